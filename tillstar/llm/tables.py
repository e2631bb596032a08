"""Reading the corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.config import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
CLEANUP_OPTION = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps read the files, so a lost executor costs no recomputation, and
    the shuffle files behind them are removed as soon as the table is written.
    """
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP_OPTION, "false")
    conf.set(CLEANUP_OPTION, "true")
    try:
        return materialize(df, name)
    finally:
        conf.set(CLEANUP_OPTION, before)


def word_count(text: Column) -> Column:
    """Words (runs of anything but ASCII white space) in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def text_words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE_PATTERN), lambda w: w != "")


def held_out_ids(remainder: int) -> Column:
    """Whether a document is held out: the CRC-32 of its id as text, modulo 5, is ``remainder``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == remainder, F.lit(False))


def ascii_lower(text: Column) -> Column:
    """The text with A to Z in lower case; all other letters stay."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))
