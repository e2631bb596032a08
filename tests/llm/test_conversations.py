"""Repaired conversations against a search over all edits. All turns are made up for the tests."""

import hashlib
import random
from functools import cache

from pyspark.sql import functions as F

from tillstar.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string, digest string, audit string"
ROLES = {"u": "user", "a": "assistant"}


def turns_of(pick, conv):
    """A few turns with gaps, repeats, odd roles, null values and texts without an end."""
    texts = ["Hello.", "How so?", "No end", " \n", "", None, "Well. ", "Yes!", "7"]
    rows = [(conv, i if pick.random() > 0.1 else None, pick.choice(["user", "assistant", "user", "assistant", "system", None, "tool"]),
             pick.choice(texts) if pick.random() < 0.5 else f"Turn {i}.") for i in range(pick.randint(0, 7)) if pick.random() > 0.1]
    return rows + [r for r in rows if pick.random() < 0.1]


def faults_of(rows):
    seen, out = set(), []
    for _, _, role, text in rows:
        bare = (text or "").rstrip(" \t\n\v\f\r")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(rows, faults):
    """Least cost and first edits in ASCII order, from the end of the conversation to its start."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def rest(i, last, inserted=0):
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        if i < len(rows):
            role, text, late = rows[i][2], rows[i][3], faults[i] == "truncated"
            cost, edits, kept = rest(i + 1, last)
            options.append((cost + 3, "D" + edits, kept))
            for r in follows[last] if faults[i] not in ("blank", "duplicate") else "":
                cost, edits, kept = rest(i + 1, r)
                if role[:1] == r:
                    options.append((cost + late, "K" + edits, ((role, text), *kept)))
                if r != "s":
                    options.append((cost + late + 2, "R" + edits, ((ROLES[r], text), *kept)))
        for r in follows[last].replace("s", "") if inserted < 4 else "":
            cost, edits, kept = rest(i, r, inserted + 1)
            options.append((cost + 2, "I" + edits, ((ROLES[r], ""), *kept)))
        return min(options, default=(10**9, "", ()))

    return rest(0, "")


def test_repairs_are_the_cheapest(spark):
    pick = random.Random(4)
    by_conv = {c: turns_of(pick, c) for c in range(150)}
    rows = [(*r, "x", "x", "x") for c in by_conv.values() for r in c]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    plans = conversations.plan_repairs(turns, spark.createDataFrame([(c,) for c in by_conv], "conv_id long"))
    found = {r.conv_id: r for r in conversations.with_digests(turns, plans).collect()}
    repaired = {}
    for r in conversations.repaired_turns(turns, plans).orderBy("conv_id", "position").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
        assert r.position == len(repaired[r.conv_id])
    assert set(found) == set(by_conv)

    def order(row):
        digest = hashlib.md5(f"{len(row[2] or '')}:{row[2] or ''}{row[3] or ''}".encode()).digest()
        return row[1] is not None, row[1] or 0, digest

    for conv, rows in by_conv.items():
        rows = sorted(rows, key=order)
        rows = [(c, t, role or "", text or "") for c, t, role, text in rows]
        faults = faults_of(rows)
        cost, audit, kept = cheapest(rows, faults)
        got = found[conv]
        assert (got.cost, got.audit, tuple(repaired.get(conv, ()))) == (cost, audit, kept), rows
        assert [got.blank, got.duplicate, got.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        numbers = {t for _, t, *_ in rows if t is not None}
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [r[2][:1] for r in rows]
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        text = "\n".join(f"{r}:{t}" for r, t in kept)
        assert got.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_long_conversations_spill(spark, monkeypatch):
    turns = spark.range(30_000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.lit("Turn "), F.col("id").cast("string"), F.when(F.col("id") % 1000 == 0, "").otherwise(".")).alias("text"),
    )
    monkeypatch.setattr(conversations, "POINTER_BYTES", 100)
    (row,) = conversations.plan_repairs(turns.where("id <> 500")).collect()
    assert (row.gaps, row.truncated, row.illegal, row.cost) == (1, 30, 1, 32)
    assert row.audit == "K" * 499 + "K" + "I" + "K" * 29_499


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    plans = conversations.plan_repairs(none)
    assert plans.count() == 0 and conversations.with_digests(none, plans).count() == 0
    assert conversations.repaired_turns(none, plans).count() == 0
