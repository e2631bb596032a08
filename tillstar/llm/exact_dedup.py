"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A batch of new documents is
reduced to one row per digest, a sort-merge anti-join drops the digests that the
index already holds, and the rest is appended. The index side of that join is
never shuffled, so the cost of a batch follows the batch, not the corpus.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.config import checkpoint_dir
from tillstar.llm.tables import read_table, stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A to Z in lower case; a null text counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()), 256))


class DigestIndex:
    """Digests of every text seen so far, with the id of the document that stands for it.

    ``path`` is a folder that all executors share. An index is reopened by giving
    the same path and the same number of buckets.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.buckets = buckets
        self.name = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        place = path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{place}'"
        )

    def table(self) -> DataFrame:
        """One row per known digest: ``digest, keep_id``."""
        return self.spark.table(self.name)

    def add(self, prints: DataFrame) -> None:
        """Append the digests of ``prints`` (``doc_id, digest``) that are new.

        Among equal texts of one batch the largest id is kept; a null id only
        if the text has no other. A text that an earlier batch brought keeps its
        document.
        """
        batch = prints.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        fresh = batch.hint("merge").join(self.table().hint("merge"), "digest", "left_anti")
        fresh = stored(fresh.select("digest", "keep_id"), "fresh-digests")
        fresh.repartition(self.buckets, "digest").write.insertInto(self.name)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, digest`` of each document."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_digest(F.col(text_col)).alias("digest"))


def duplicate_groups(prints: DataFrame, index: DigestIndex) -> DataFrame:
    """Each document with the one that stands for its text in the index.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Copies of one
    text may be a large part of all rows: they are counted before the shuffle,
    and the join back has a single row per text on its other side, so adaptive
    execution can split the copies. Empty and null texts form one group. Rows
    that repeat the kept id are all marked kept. An empty table gives no rows.
    """
    sizes = prints.groupBy("digest").agg(F.count("*").alias("group_size"))
    groups = stored(sizes.join(index.table(), "digest"), "digest-groups")
    return prints.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact copies among all documents; the copy with the largest id stays.

    The corpus is loaded as two arrivals, newest documents first, so a text's
    largest id reaches the index before its older copies.
    """
    prints = stored(fingerprints(read_table(spark, data_dir, "documents")), "fingerprints")
    middle = prints.agg(F.avg("doc_id")).first()[0] or 0.0
    index = DigestIndex(spark, f"{checkpoint_dir(spark).rstrip('/')}/digest-index-{uuid.uuid4().hex}")
    newer = F.coalesce(F.col("doc_id") >= middle, F.lit(False))
    index.add(prints.where(newer))
    index.add(prints.where(~newer))
    return duplicate_groups(prints, index)
