"""Each corpus operator against a brute-force version, on small tables with odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillstar.config import checkpoint_dir
from tillstar.llm import decontamination, exact_dedup, html_text, language_model, mixing, near_dedup
from tillstar.llm import quality, sharding, substring_dedup, token_files

SCHEMA = "doc_id long, text string, source string, digest string, score string"


def made_up_rows():
    """Texts with copies, near copies, shared passages, odd white space, and empty and null texts."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["É", "日本", "Ab,"]
    long = [" ".join(pick.choices(words, k=pick.randint(20, 90))) for _ in range(25)]
    near = [t.replace(t.split()[7], "other", 1) for t in long[:8]]
    shared = " ".join(pick.choices(words, k=30))
    mixed_in = [f"{t[:40]} {shared}\n{t[40:80]}" for t in long[8:16]]
    odd = ["", None, "  ", "one", "ONE", "a b c", " a\t\tb \n", long[0], long[0].upper(), "x " * 3000]
    texts = long + near + mixed_in + odd
    return [(i * 3 % 101, t, f"s{i % 4}" if i % 5 else None, "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return (text or "").encode().split()


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_exact_duplicates(spark, docs, no_docs, rows):
    def run(df, name):
        prints = exact_dedup.fingerprints(df)
        index = exact_dedup.DigestIndex(spark, f"{checkpoint_dir(spark)}/{name}", 4)
        index.add(prints)
        index.add(prints)
        return exact_dedup.duplicate_groups(prints, index).collect()

    groups = {}
    for d, t, *_ in rows:
        groups.setdefault(lower(t), []).append(d)
    want = {d: (max(g), len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for d in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in run(docs, "some")} == want
    assert run(no_docs, "none") == []


def test_shards_are_stable_and_slots_have_no_gaps(docs, no_docs, rows):
    found = sharding.shard_documents(docs, 5).collect()
    assert len(found) == len(rows)
    assert all(r.grown_shard in (r.shard, 5) for r in found)
    for shard in {r.shard for r in found}:
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(no_docs, 5).count() == 0


def test_mix_meets_targets(docs, no_docs, rows):
    documents, taken = mixing.mix(docs, block_words=4)
    size = {d: len(split(t)) for d, t, *_ in rows}
    words = {r.doc_id: r.n for r in taken.groupBy("doc_id").agg(F.sum("n_words").alias("n")).collect()}
    targets = {r.source: (r.source_size, r.target) for r in documents.collect()}
    assert all(words.get(d, 0) <= 2 * n for d, n in size.items())
    assert sum(t for _, t in targets.values()) == pytest.approx(1.5 * sum(size.values()))
    for source, (total, target) in targets.items():
        own = [d for d, _, s, *_ in rows if s == source]
        assert total == sum(size[d] for d in own)
        assert sum(words.get(d, 0) for d in own) == pytest.approx(target, abs=8)
    assert mixing.mixed_texts(docs).columns == docs.columns
    assert mixing.mixed_texts(no_docs).count() == 0


def test_rows_without_an_id_are_mixed_too(spark):
    rows = [(None, f"word{i} " * 70, "a", 1, "x") for i in range(20)] + [(3, "b " * 400, "b", 1, "x"), (None, None, None, 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, pass int, block string")
    mixed = mixing.mixed_texts(docs)
    assert mixed.columns == docs.columns
    assert {r.text.split()[0] for r in mixed.collect()} >= {f"word{i}" for i in range(20)}


def test_permutation_is_complete():
    for n in (1, 2, 7, 1000):
        assert sorted(mixing.permuted(np.arange(n), n, 3)) == list(range(n))


def near_groups(rows):
    """Shingle count and smallest linked id of each document, from all pairs."""
    sets = {}
    for d, t, *_ in rows:
        w = split(lower(t))
        sets[d] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a, x in sets.items() for b, y in sets.items() if a < b and x and 100 * len(x & y) >= 80 * len(x | y)]
    group, before = {d: d for d in sets}, None
    while group != before:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {d: (len(sets[d]), group[d]) for d in sets}


def test_near_duplicates(docs, no_docs, rows):
    found = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == near_groups(rows)
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_near_copies_around_the_limit(spark):
    """Copies of one text with more and more words replaced: some link, others are only nearly alike."""
    pick = random.Random(11)
    base = [f"w{pick.randrange(500)}" for _ in range(150)]
    rows = []
    for i in range(240):
        words = list(base[: 150 - i % 3])
        for at in pick.sample(range(len(words)), i % 12):
            words[at] = f"w{pick.randrange(40)}"
        rows.append((i, " ".join(words)))
    want = near_groups(rows)
    assert 20 < len({c for _, c in want.values()}) < 200
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want


def test_repeated_passages(docs, no_docs, rows):
    first = {}
    for d, t, *_ in rows:
        w = split(t)
        for i in range(len(w) - 12):
            key = tuple(w[i : i + 13])
            first[key] = min(first.get(key, d), d)
    want = {}
    for d, t, *_ in rows:
        w = split(t)
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < d for j in range(i, i + 13)}
        want[d] = (len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode())
    found = substring_dedup.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == want
    assert any(n for _, n, _ in want.values())
    assert substring_dedup.remove_repeats(no_docs).count() == 0


def test_leaks_with_replaced_words(spark, docs, no_docs, rows):
    words = rows[3][1].split()[2:18]
    words[8] = "replaced"
    items = [(1, " ".join(words).upper()), (2, "nothing like it " * 5), (3, None), (4, "short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    leaks = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert (rows[3][0], 1) in leaks and {i for _, i in leaks} == {1}
    assert decontamination.without_leaks(docs, benchmark).count() == len(rows) - len(leaks)
    assert decontamination.find_leaks(no_docs, benchmark).count() == 0


def test_leaks_with_several_replaced_words(spark):
    item = [f"w{i}" for i in range(15)]
    long = [f"v{i}" for i in range(60)]
    two = " ".join("other" if i in (5, 10) else w for i, w in enumerate(item))
    fifths = " ".join("other" if i % 5 == 4 else w for i, w in enumerate(long))
    half = " ".join(item[:8])
    docs = spark.createDataFrame([(1, f"so {two} it is"), (2, fifths), (3, f"{half} and then nothing more of it")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(long))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(1, 1), (2, 2)}


def test_language_model_scores(docs, no_docs, rows):
    parted = docs.withColumn("held_out", F.col("doc_id") % 5 == 1)
    words = {d: [*split(lower(t)), None] for d, t, *_ in rows}
    counts = Counter(w for d, own in words.items() if d % 5 != 1 for w in own)
    total = sum(counts.values())
    found = language_model.score_texts(parted).collect()
    for r in found:
        own = words[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert language_model.score_texts(no_docs.withColumn("held_out", F.lit(False))).count() == 0


def test_language_model_tells_equally_frequent_words_apart(spark):
    """Two made-up languages whose words are all about as frequent: a text in one is likelier than a mix of both."""
    pick = random.Random(3)
    tongues = [[f"{c}{i}" for i in range(1000)] for c in "ab"]
    rows = [(i, " ".join(pick.choices(tongues[i % 2], k=200)), False) for i in range(400)]
    rows += [(1000 + i, " ".join(pick.choices(tongues[i % 2], k=60)), True) for i in range(10)]
    rows += [(2000 + i, " ".join(pick.choice(tongues[j % 2]) for j in range(60)), True) for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    score = {r.doc_id: r.score for r in language_model.score_texts(docs).collect()}
    assert min(score[1000 + i] for i in range(10)) > max(score[2000 + i] for i in range(10)) + 5


def test_forward_recursion_sums_over_all_state_paths():
    model = language_model.first_model(5, states=2)
    text = np.array([0, 3, 4, 1], np.uint16)
    total = 0.0
    for path in np.ndindex(2, 2, 2, 2):
        p = model.start[path[0]] * model.emits[text[0], path[0]]
        for t in range(1, 4):
            p *= model.moves[path[t - 1], path[t]] * model.emits[text[t], path[t]]
        total += p
    assert language_model.log_likelihoods(model, [text, text[:1]])[0] == pytest.approx(math.log10(total))


def test_quality_on_held_out_texts(spark, no_docs):
    pick = random.Random(2)
    good = [" ".join(pick.choices(["the", "river", "runs", "by", "town"], k=30)) + "." for _ in range(80)]
    rows = [(i, t if i % 3 else t.upper().replace(" ", "!! "), int(i % 3 > 0)) for i, t in enumerate(good)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", 1)], "doc_id long, text string, label int")
    weights = quality.fit(docs.where("doc_id < 60 OR doc_id >= 900"))
    scored = quality.with_scores(docs.where("doc_id >= 60"), weights).collect()
    assert all((r.score >= 0.3) == bool(r.label) for r in scored if r.doc_id < 900)
    assert all(0 <= r.score <= 1 for r in scored)
    assert quality.with_scores(no_docs, weights).count() == 0


def test_page_text(spark):
    page = (
        "<html><body><header><a href=/>Site</a></header><nav><ul><li>Menu</ul></nav><div class='post n1'><h1>Title</h1>"
        "<p>One &amp; two<b> three<br>four<p>Five<script>var t='</p>';</script></div><aside>Side</aside>"
        "<div class=comments><p>First!</p></div><form>Mail <input></form><footer>&copy; 2020</footer>"
    )
    rows = [(1, "http://a.example/1", page), (2, "http://a.example/2", None), (3, None, page), (4, "nonsense", "<p")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    text = "Title\nOne & two three four\nFive"
    found = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_pages(pages).collect()}
    assert found == {1: (text, len(text)), 2: ("", 0), 3: (text, len(text)), 4: ("", 0)}


def test_scripts_end_at_their_own_end_tag():
    script = "<script>for(i=0;i<a.length;i++)f(a[i])</script>"
    page = f"<body>{script}<article><p>One</p><SCRIPT>if(a<b)c('</p>')</SCRIPT ><p>Two</p></article>{script}"
    assert html_text.page_text(page, None) == "One\nTwo"


def test_everyday_words_in_names_leave_the_article_whole():
    long = "Trees are searched from the root down to their leaves. " * 5
    links = "<ul><li><a href=/1>Another story</a><li><a href=/2>One more</a></ul>"
    page = (
        f"<article><h2 id=related-work>Related work</h2><p class=notice>Much <b class=share>was</b> done.</p>"
        f"<section id=search-algorithms><h3>Search algorithms</h3><p>Short.</p></section><div class=form-notes>{long}</div>"
        f"<div id=related-posts><h3>Related posts</h3>{links}</div><div class=share>Tell a friend</div>"
        f"<div id=comments><h3>Comments</h3><p>{long}</p></div><ol class=comment-list><li>{long}</ol></article>"
    )
    want = ["Related work", "Much was done.", "Search algorithms", "Short.", long.strip()]
    assert html_text.page_text(page, None).split("\n") == want


def test_wrappers_named_like_other_parts_keep_their_article():
    text = "Trees are searched from the root down to their leaves. " * 6
    story = f"<p>{text}</p>"
    comments = f"<div class=comments><p>{'I agree with all of this. ' * 40}</p></div>"
    small = "<form action=/join><p>Join our mailing list</p></form>"
    want = text.strip()
    for page in (
        f"<body><form action=/page>{story}</form></body>",
        f"<body><form action=/page><h1>Trees</h1>{story}{comments}</form></body>",
        f"<body><div class='wrapper sidebar-right'>{story}</div></body>",
        f"<body><div id=page class='site right-sidebar'><h1>Trees</h1>{story}{small}<div class=sidebar>More</div></div></body>",
        f"<body><div>Site</div><div class='post comments-open'><h1>Trees</h1>{story}</div>{comments}</body>",
        f"<body><div class='post comments-open'>{story}</div></body>",
    ):
        assert html_text.page_text(page, None).removeprefix("Site\n").removeprefix("Trees\n") == want, page[:80]


def test_articles_in_several_containers_stay_whole(spark):
    def page(i):
        top = f"<div class=top><h1>Title {i}</h1><p>Lead of story {i}.</p></div>"
        body = f"<div class=text><p>{f'Story {i} goes on. ' * 20}</p></div>"
        return f"<body><div class=site>The Daily Example</div><div class=story>{top}{body}</div></body>"

    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(4)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    want = {i: f"Title {i}\nLead of story {i}.\n" + " ".join([f"Story {i} goes on."] * 20) for i in range(4)}
    assert {r.page_id: r.text for r in html_text.extract_pages(pages).collect()} == want
    assert html_text.page_text(page(1), None) == "The Daily Example\n" + want[1]


def test_token_parts_are_large_enough_to_share_pieces(spark, tmp_path):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.repeat(F.lit("some words "), 90_000).alias("text"))
    token_files.write_tokens(docs, str(tmp_path / "tokens"), tokenizer)
    blocks = spark.read.parquet(str(tmp_path / "tokens"))
    assert blocks.select("part").distinct().count() == 1
    assert token_files.read_documents(spark, str(tmp_path / "tokens")).count() == 40


def test_token_files_round_trip(docs, no_docs, rows):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want, start = [], 0
    for d, t, *_ in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], np.uint32)
        want.append((d, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.tokenize_documents(docs).collect())) == want
    assert token_files.tokenize_documents(no_docs).count() == 0
    empty = token_files.tokenize_documents(docs.where("trim(coalesce(text, '')) = ''").withColumn("text", F.lit("")))
    assert all(r.n_tokens == 1 for r in empty.collect())


def test_grammar_expands_any_range():
    pick = np.random.default_rng(1)
    ids = pick.zipf(1.5, 20000).clip(0, 300).astype(np.uint32)
    ids[500:900] = 7
    block = token_files.compress(ids, 301)
    assert len(block["symbols"]) < 4 * len(ids) * 0.7
    for a, b in [(0, 20000), (510, 511), (3, 900), (19990, 20000)]:
        assert (token_files.expand(block, a, b) == ids[a:b]).all()
