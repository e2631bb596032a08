"""Spelling variants against all pairs of words. The words are made up for the tests."""

import random
import re
from collections import Counter

from tillstar.llm import spelling

SCHEMA = "text string, word string, n string, block string"


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_texts():
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdéÉßxyz", k=pick.randint(4, 9))) for _ in range(60)]
    for w in words[:50]:
        at = pick.randrange(len(w))
        words += [w[:at] + w[at + 1 :], w[:at] + pick.choice("abÿ") + w[at:], w[:at] + "k" + w[at + 1 :]]
    words += ["a" * 5000, "a" * 4999 + "b", "a" * 5001]
    texts = [" ".join(pick.choice([w, w.upper() if w.isascii() else w, w]) for w in pick.choices(words, k=40)) for _ in range(60)]
    return [*texts, *[f"{w}, {w}; {w}!" for w in words[-3:]], "", None, "  ", "1 2", texts[0], texts[0], "stonexy " * 3 + "stonex " * 6 + "stone " * 12]


def expected(texts):
    found = (w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = Counter("".join(c.lower() if c.isascii() else c for c in w) for w in found)
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, vs in near.items():
        best = min(vs, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return rows


def test_spelling_variants(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, "x", "x", "x") for t in texts], SCHEMA).repartition(3)
    want = expected(texts)
    found = spelling.spelling_variants(docs).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert any(r.form and r.root != r.form for r in found)
    assert spelling.spelling_variants(docs.where("text IS NULL")).count() == 0


def test_large_blocks_are_dealt_to_several_tasks(spark):
    words = spelling.word_counts(spark.createDataFrame([(t,) for t in made_up_texts()], "text string"), 1, 1)
    names = [r.word for r in words.collect()]
    pairs = spelling.near_words(words, tile_words=3).collect()
    assert len(pairs) == len({(r.word, r.near) for r in pairs})
    assert {(r.word, r.near) for r in pairs} == {(a, b) for a in names for b in names if one_edit(a, b)}
