"""Streaming removal of repeated and re-sent transaction lines within a horizon.

Copies are rows equal in the six business columns (raw text, NULLs equal). In
arrival order, a copy is emitted when it is the first of its key, or when it
arrived more than ``horizon`` after the previous copy; copies arriving at the
same instant are duplicates of one another.

A keyed state table holds the last arrival time of every key seen within the horizon.
Each micro-batch is put behind the state's rows, and a window over both gives each row
its previous copy: for the first copy of a key in the batch, that is the state's. The state
is never broadcast. All of it is built-in DataFrame work: nothing runs per key in Python.
The state is rewritten per batch into one of two slots (``batch_id % 2``), so a batch replayed after a stop still finds the state of
the batch before it, and its output folder is overwritten: every emitted row
is written exactly once. Keys whose last copy is older than the horizon
(measured from the latest arrival seen) are dropped from the state, because
a later copy would be emitted anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.cleaning import TRANSACTION_COLUMNS
from tillstar.streaming.sources import TRANSACTION_FEED_SCHEMA

_STATE_SCHEMA = ", ".join(
    [f"{f.name} {f.dataType.simpleString()}" for f in TRANSACTION_FEED_SCHEMA.fields if f.name in TRANSACTION_COLUMNS]
    + ["last_seen timestamp_ntz"]
)


def _horizon(days: float) -> F.Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(days * 86_400.0))


def emitted_copies(batch: DataFrame, state: DataFrame, horizon_days: float) -> DataFrame:
    """Rows of ``batch`` to emit, given the last arrival per key from earlier batches."""
    seen = state.select(*TRANSACTION_COLUMNS, F.col("last_seen").alias("received_at"), F.lit(False).alias("_arrived"))
    both = seen.unionByName(batch.withColumn("_arrived", F.lit(True)))
    w = Window.partitionBy(*TRANSACTION_COLUMNS).orderBy("_arrived", "received_at").rowsBetween(Window.unboundedPreceding, -1)
    flagged = both.withColumn("_previous", F.last("received_at", ignorenulls=True).over(w)).where("_arrived")
    keep = F.col("_previous").isNull() | (F.col("received_at") > F.col("_previous") + _horizon(horizon_days))
    return flagged.where(keep).select(*TRANSACTION_FEED_SCHEMA.fieldNames())


def next_state(batch: DataFrame, state: DataFrame, horizon_days: float) -> DataFrame:
    """Last arrival per key after the batch, keeping only keys seen within the horizon."""
    arrivals = batch.select(*TRANSACTION_COLUMNS, F.col("received_at").alias("last_seen")).unionByName(state)
    merged = arrivals.groupBy(*TRANSACTION_COLUMNS).agg(F.max("last_seen").alias("last_seen"))
    latest = arrivals.agg(F.max("last_seen")).first()[0]
    if latest is None:
        return merged
    return merged.where(F.col("last_seen") >= F.lit(latest) - _horizon(horizon_days))


def start_dedup_stream(
    stream: DataFrame,
    output_dir: str,
    checkpoint_location: str,
    horizon_days: float = 14,
    available_now: bool = True,
) -> StreamingQuery:
    """Emit each line's copies per the horizon rule into ``<output_dir>/batch_id=<n>`` (exactly once).

    The keyed state lives next to the checkpoint, in ``<checkpoint>/state/slot=<0|1>``.
    """
    out_root = output_dir.rstrip("/")
    state_root = f"{checkpoint_location.rstrip('/')}/state"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*TRANSACTION_FEED_SCHEMA.fieldNames()).persist()
        try:
            if batch_id:  # the batch before has written its state; if it can't be read, the stream must stop
                state = spark.read.schema(_STATE_SCHEMA).parquet(f"{state_root}/slot={(batch_id - 1) % 2}")
            else:
                state = spark.createDataFrame([], _STATE_SCHEMA)
            emitted_copies(rows, state, horizon_days).write.mode("overwrite").parquet(
                f"{out_root}/batch_id={batch_id}"
            )
            next_state(rows, state, horizon_days).write.mode("overwrite").parquet(
                f"{state_root}/slot={batch_id % 2}"
            )
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_emitted(spark: SparkSession, output_dir: str) -> DataFrame:
    """All emitted rows, without the batch id."""
    return spark.read.schema(TRANSACTION_FEED_SCHEMA).parquet(output_dir).select(*TRANSACTION_FEED_SCHEMA.fieldNames())


# Reference SQL (DuckDB) stating what the queries of this module return; the tests compare them.

STREAM_DEDUP_TRANSACTIONS_SQL = """
SELECT order_id, order_date, product_id, quantity_ordered, customer_id, time_id, received_at FROM (
    SELECT *, lag(received_at) OVER (
        PARTITION BY order_id, order_date, product_id, quantity_ordered, customer_id, time_id ORDER BY received_at) AS prev
    FROM transaction_feed)
WHERE prev IS NULL OR received_at - prev > INTERVAL 14 DAY
"""
