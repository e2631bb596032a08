"""Stable sharding by jump consistent hashing.

A key's shard follows from the key and the number of shards alone. The key seeds
a stream of random numbers, and each number says at which shard count the key
moves next; the last move before the present count is its shard. When one shard
is appended, a key either stays or moves to the new shard, and only the fair
fraction moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.tables import read_table, stored

NUMBERING_BUCKETS = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of ``key`` among ``shards``, from 0. A null key has a shard too, always the same.

    Each step moves on by one shard at least, so ``shards`` steps reach the end.
    """

    def step(state: Column, i: Column) -> Column:
        drawn = (F.shiftrightunsigned(F.xxhash64(key, i), 11) + 1) / F.lit(float(1 << 53))
        later = F.least(F.floor((state["next"] + 1) / drawn), F.lit(shards)).cast("long")
        done = state["next"] >= shards
        return F.struct(
            F.when(done, state["shard"]).otherwise(state["next"]).alias("shard"),
            F.when(done, state["next"]).otherwise(later).alias("next"),
        )

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step, lambda s: s["shard"].cast("int"))


def number_rows(df: DataFrame, group: str, order: list[str], name: str = "slot") -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, never sorting a whole group in one task.

    Rows are dealt to a fixed number of buckets by their order columns and
    numbered inside them; each bucket then starts where the one before it ends.
    The table of starts has at most groups times buckets rows.
    """
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(NUMBERING_BUCKETS)))
    counts = dealt.groupBy(group, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col(group).alias("_group"),
        F.col("_bucket").alias("_of"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
    )
    inside = Window.partitionBy(group, "_bucket").orderBy(*order)
    numbered = dealt.withColumn("_row", F.row_number().over(inside) - 1)
    match = (F.col(group) == F.col("_group")) & (F.col("_bucket") == F.col("_of"))
    return numbered.join(F.broadcast(starts), match).select(*df.columns, (F.col("_start") + F.col("_row")).alias(name))


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Place each document on a shard by its id.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``: ``size``
    is the text's UTF-8 bytes plus 8, ``slot`` numbers the rows of a shard, and
    ``grown_shard`` is the shard once one more is appended. A null text counts
    as empty. Rows that share an id share a shard and get slots of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    key = F.col("doc_id")
    placed = docs.select(
        key,
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(key, shards).alias("shard"),
        jump_shard(key, shards + 1).alias("grown_shard"),
    )
    numbered = number_rows(stored(placed, "placed-documents"), "shard", ["doc_id", "text_crc32", "size"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents on 24 shards."""
    return shard_documents(read_table(spark, data_dir, "documents"))
