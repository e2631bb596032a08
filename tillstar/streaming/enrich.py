"""Streaming enrichment of the transaction feed against fixed master snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstar.operators.cleaning import conform_transactions
from tillstar.operators.enrich import ENRICHED_COLUMNS, enrich_transactions


def start_enrich_stream(
    stream: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    output_dir: str,
    quarantine_dir: str,
    checkpoint_location: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Conform and enrich each micro-batch; append enriched rows and quarantined rows.

    Each batch writes ``<dir>/batch_id=<n>`` with overwrite, so a batch that is
    replayed after a stop replaces its own partial output: every row lands
    exactly once.
    """
    out_root, q_root = output_dir.rstrip("/"), quarantine_dir.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            conformed = conform_transactions(batch)
            enriched = enrich_transactions(conformed.valid, products, customers)
            enriched.write.mode("overwrite").parquet(f"{out_root}/batch_id={batch_id}")
            conformed.quarantine.write.mode("overwrite").parquet(f"{q_root}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_batches(spark: SparkSession, path: str, schema: StructType, columns: list[str]) -> DataFrame:
    """All rows written by a per-batch sink, without the batch id."""
    return spark.read.schema(schema).parquet(path).select(*columns)


def read_enriched_output(spark: SparkSession, output_dir: str, schema: StructType) -> DataFrame:
    return read_batches(spark, output_dir, schema, ENRICHED_COLUMNS)
