"""The corpus pipeline: from raw documents to token files for training.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the corpus tables. All but the last return documents with the same columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.config import checkpoint_dir
from tillstar.llm.decontamination import without_leaks
from tillstar.llm.mixing import mixed_texts
from tillstar.llm.near_dedup import near_duplicates
from tillstar.llm.quality import THRESHOLD, fit_corpus, with_scores
from tillstar.llm.tables import read_table, stored
from tillstar.llm.token_files import tokenize_documents


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    weights = fit_corpus(docs.select("doc_id", "text"), read_table(spark, data_dir, "labels"))
    return with_scores(docs, weights, "_quality").where(F.col("_quality") >= THRESHOLD).drop("_quality")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; rows without an id stay."""
    dropped = near_duplicates(docs.select("doc_id", "text")).where("NOT kept AND doc_id IS NOT NULL").select("doc_id")
    return docs.join(stored(dropped, "near-duplicates"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out the sources until they have their target weights."""
    return mixed_texts(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files and list their documents."""
    return tokenize_documents(docs.select("doc_id", "text"))


STAGES = [
    ("quality", keep_good),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_sources),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/pipeline-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
