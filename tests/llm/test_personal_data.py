"""Personal data against plain regular expressions. All numbers and addresses are made up for the tests."""

import random
import re

from tillstar.llm import personal_data

SCHEMA = "doc_id long, text string, row string, spans string, kind string"
RULES = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def strict_spans(text):
    found = []
    for kind, rule in enumerate(RULES):
        for m in re.finditer(rule, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            fits = (True, all(int(p) <= 255 for p in m.group().split(".")) if kind == 1 else True,
                    16 <= len(digits) <= 19 and luhn(digits), 8 <= len(digits) <= 15)
            if fits[kind]:
                found.append((kind, m.start(), m.end()))
    return found


def made_up_card(pick):
    digits = "".join(pick.choices("0123456789", k=15))
    return next(digits + c for c in "0123456789" if luhn(digits + c))


def made_up_texts():
    pick = random.Random(6)
    texts = []
    for i in range(400):
        data = [f"a{i}.b@mail{i % 7}.example.com", ".".join(str(pick.randint(0, 300)) for _ in range(4)), made_up_card(pick),
                f"+1 (555) 010-{pick.randint(1000, 9999)}", f"version {i}.{i % 9}", "".join(pick.choices("0123456789", k=16)), "é😀 word"]
        texts.append(" words and ".join(pick.sample(data, 4)) + pick.choice([".", "!!", ""]))
    odd = ["a@b.c_d@e.f.g", "1.2.3.4.5.6.7.8", "@", "a@b", "+1 2", "", None, "no data", "é+49 30 1234567-", "x%@-.-", "1.2.3.0004", "9.9.9.99999999999999999999",
           "a" * 9000, "1" * 9000, "1." * 9000, "a@b" + ".c" * 9000, "+1" + " " * 9000, "1-" * 9000]
    return texts + odd


def test_personal_data(spark):
    cards = [made_up_card(random.Random(i)) for i in (1, 2)]
    texts = [*made_up_texts(), f"Paid with {cards[0]} {cards[1]} twice"]
    docs = spark.createDataFrame([(i % 410, t, "x", "x", "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    marked = docs.select("doc_id", "text")
    found = {}
    for r in personal_data.personal_data(marked).collect():
        found.setdefault(r.doc_id, []).append(sorted(r.spans))
    want = {}
    for i, t in enumerate(texts):
        want.setdefault(i % 410, []).append(strict_spans(t))
    assert {d: sorted([tuple(s[:3]) for s in spans if s.strict] for spans in rows) for d, rows in found.items()} == {
        d: sorted(rows) for d, rows in want.items()
    }
    added = [tuple(s[:3]) for spans in found[(len(texts) - 1) % 410] for s in spans if not s.strict]
    assert {(2, 10, 26), (2, 27, 43)} <= set(added)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a@b.c", *"xxx"), (1, "a@b.c", *"xxx"), (None, "plain", *"xxx"), (2, None, *"xxx")], SCHEMA)
    found = personal_data.personal_data(docs).collect()
    assert sorted(len(r.spans) for r in found) == [0, 0, 1, 1]
    assert personal_data.personal_data(docs.where("false")).count() == 0


def test_counts_by_kind(spark, tmp_path):
    card = made_up_card(random.Random(3))
    texts = [f"+1 555 010 1234, {card}, a@b.c", f"{card}, 1.2.3.4, {card}, a@b.c, c@d.e, f@g.h", "+1 555 010 1234; +1 555 010 1235", "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = personal_data.find_personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found] == [(1, 0, 1, 1), (3, 1, 2, 0), (0, 0, 0, 2), (0, 0, 0, 0), (0, 0, 0, 0)]
