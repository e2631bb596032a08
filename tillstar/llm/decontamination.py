"""Removing benchmark passages from training text, found by spaced seeds.

A seed is a fixed mask over consecutive words: the words under it are hashed, the
others ignored, so a passage is found even where single words were replaced. Equal
seeds of a benchmark item and a document suggest how the two lie on each other; the
overlap is then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.tables import SPACE_PATTERN, read_table, stored

#: Positions that each mask reads. Whichever two of ten words are replaced, one mask ignores both.
MASKS = (
    (0, 1, 2, 5, 8, 9),
    (0, 1, 3, 4, 7, 8),
    (0, 1, 3, 6, 7, 9),
    (0, 2, 3, 6, 8, 9),
    (0, 2, 4, 5, 6, 7),
    (0, 3, 4, 5, 6, 9),
    (1, 2, 3, 5, 6, 8),
    (1, 4, 6, 7, 8, 9),
    (2, 3, 4, 5, 7, 9),
)
SPAN = 10
#: An overlap scores 1 for an equal word and loses this for a replaced one.
REPLACED = 3
LEAST_SCORE = 9
#: An overlap with a lower score also counts if it has this part of the item's words.
MOST_WORDS = 0.8
#: Benchmark seeds in one broadcast; more are searched in several passes.
BLOCK_SEEDS = 2_000_000


def plain_words(text: Column) -> Column:
    """Words in lower case without punctuation at their ends; a null text has none."""
    bare = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}\x20\x09-\x0D]+(?=[\x20\x09-\x0D]|$)", "")
    return F.filter(F.split(bare, SPACE_PATTERN), lambda w: w != "")


def seeds(texts: DataFrame, words: str) -> DataFrame:
    """One row for each mask and place in the array column ``words``, which it replaces: ``place, seed``.

    Words are hashed once each; the masks then combine numbers.
    """
    others = [c for c in texts.columns if c != words]
    hashed = texts.select(*others, F.transform(words, lambda w: F.xxhash64(w)).alias("_words"))
    begins = F.when(F.size("_words") >= SPAN, F.sequence(F.lit(0), F.size("_words") - SPAN))
    places = hashed.select(*others, "_words", F.explode(begins).alias("place"))
    # Each place takes its own words along, so that rows don't carry the whole text.
    windows = places.select(*others, "place", *[F.get("_words", F.col("place") + p).alias(f"_{p}") for p in range(SPAN)])
    made = [F.xxhash64(F.lit(k), *[F.col(f"_{p}") for p in mask]) for k, mask in enumerate(MASKS)]
    return windows.select(*others, "place", F.explode(F.array(*made)).alias("seed"))


def overlap(doc_words: str, item_words: str, shift: str) -> Column:
    """How the item's words lie on the document's ``shift`` places on: the ``best`` score of a stretch, all equal words."""
    return F.expr(
        f"""aggregate(
            sequence(greatest(0, -{shift}), least(size({item_words}), size({doc_words}) - {shift}) - 1),
            struct(0 AS now, 0 AS best, 0 AS equal),
            (s, i) -> named_struct(
                'now', greatest(0, s.now + if({doc_words}[i + {shift}] = {item_words}[i], 1, -{REPLACED})),
                'best', greatest(s.best, s.now + if({doc_words}[i + {shift}] = {item_words}[i], 1, -{REPLACED})),
                'equal', s.equal + if({doc_words}[i + {shift}] = {item_words}[i], 1, 0)),
            s -> struct(s.best, s.equal))"""
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item: ``doc_id, item_id, score``.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``. Null, empty
    and very short texts match nothing; an item shorter than a mask can't be found.
    Rows that repeat an id count as one document. A row without an id is left out.
    """
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("item_words")).where("item_id IS NOT NULL")
    known = stored(seeds(items, "item_words").distinct(), "benchmark-seeds")
    passes = known.count() // BLOCK_SEEDS + 1
    words = docs.where("doc_id IS NOT NULL").select("doc_id", plain_words(F.col("text")).alias("doc_words"))
    found = None
    for k in range(passes):
        part = known.where(F.pmod(F.xxhash64("seed"), F.lit(passes)) == k).withColumnRenamed("place", "item_place")
        hits = seeds(words, "doc_words").join(F.broadcast(part), "seed")
        hits = hits.select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct()
        found = hits if found is None else found.union(hits)
    hits = stored(found.distinct(), "benchmark-hits")
    words = words.join(hits.select("doc_id").distinct(), "doc_id", "left_semi")
    lying = hits.join(items, "item_id").join(words, "doc_id")
    words_in_item = F.size("item_words").alias("size")
    scored = lying.select("doc_id", "item_id", words_in_item, overlap("doc_words", "item_words", "shift").alias("found"))
    held = (F.col("found.best") >= LEAST_SCORE) | (F.col("found.equal") >= MOST_WORDS * F.col("size"))
    return scored.where(held).groupBy("doc_id", "item_id").agg(F.max("found.best").alias("score"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; rows without an id stay."""
    leaks = stored(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaked-documents")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold a passage of the benchmark, with the item."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
