"""The warehouse build: masters, conformed feed, enrichment, star, audits and publication.

:class:`WarehouseBuild` chains the steps lazily over the raw feeds.
:func:`build_warehouse` runs the whole build and :func:`refresh_warehouse` adds newly
received transactions to the published tables. Both write under folders named for a
new version, audit the keys, and publish by adding one line to ``published``, which
names every folder of the version. Readers see all tables of one version or of the
next; a run that fails removes its own folders and leaves the rest as it was.

Layout under the warehouse folder::

    published/                                one line per publication; the latest counts
    star/<version>/dim_*/                     the five dimensions
    star/<version>/products/, customers/      the cleaned masters
    star/<version>/rejected_sales/            fact candidates set aside, with a reason
    star/<version>/quarantine/                feed rows that failed cleaning, as JSON with a reason
    fact_sales/version=<v>/order_year=<y>/    fact rows that version <v> wrote
    enriched_sales/version=<v>/               enriched rows that version <v> wrote
"""

from __future__ import annotations

import time
import uuid
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.config import materialize
from tillstar.operators.audits import dimension_key_problems, star_foreign_key_problems
from tillstar.operators.cleaning import Cleaned, conform_transactions, load_customers, load_products
from tillstar.operators.enrich import ENRICHED_COLUMNS, enrich_transactions
from tillstar.operators.star import (
    FACT_COLUMNS,
    FACT_SALES_COLUMNS,
    FactSplit,
    Star,
    build_dim_time,
    split_fact_rows,
    with_surrogate_key,
)
from tillstar.sources.feeds import Feeds
from tillstar.operators.star import STAR_BASE_SQL

DIMENSIONS = ("dim_customer", "dim_product", "dim_supplier", "dim_store", "dim_time")
FACT_SCHEMA = (
    "sales_sk bigint, order_id bigint, customer_id bigint, product_id bigint, supplier_id bigint, store_id bigint, "
    "quantity_ordered int, total_sales decimal(10,2), order_date date, version string, order_year int"
)
PUBLISHED_SCHEMA = "published_at bigint, version string, fact array<string>, enriched array<string>"
# The folder that Spark writes for a NULL partition value.
_NULL_YEAR = "__HIVE_DEFAULT_PARTITION__"
# Sentinel day number standing in for a NULL order date when comparing dates.
_NULL_DAY = -(2**31)

# The (warehouse folder, version) pairs that this process has written.
_written_here: set[tuple[str, str]] = set()


class WarehouseBuild:
    """Lazy chain from the raw feeds to the star schema.

    A report over ``star`` reads only the feed columns that it needs. With
    ``store_fact`` the fact rows are written once under the shared checkpoint
    folder, for jobs that read them many times.
    """

    def __init__(self, feeds: Feeds, store_fact: bool = False):
        self.feeds = feeds
        self.store_fact = store_fact

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, store_fact: bool = False) -> "WarehouseBuild":
        return cls(Feeds.read(spark, data_dir), store_fact)

    @cached_property
    def products(self) -> Cleaned:
        return load_products(self.feeds.product_feed)

    @cached_property
    def customers(self) -> Cleaned:
        return load_customers(self.feeds.customer_feed)

    @cached_property
    def transactions(self) -> Cleaned:
        return conform_transactions(self.feeds.transaction_feed)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich_transactions(self.transactions.valid, self.products.valid, self.customers.valid)

    @cached_property
    def dealt_products(self) -> DataFrame:
        """The trusted products, dealt by id into ``spark.sql.shuffle.partitions`` parts that stay apart.

        When they are too many to broadcast, the sales are shuffled to them. Adaptive execution
        would merge the parts up to a size in compressed bytes, and a sale takes so few that
        one task would sort and group millions. A number given by name it leaves alone.
        """
        feed = self.feeds.product_feed
        parts = int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return load_products(feed.repartition(parts, "product_id")).valid

    @cached_property
    def split(self) -> FactSplit:
        return split_fact_rows(enrich_transactions(self.transactions.valid, self.dealt_products, self.customers.valid))

    @cached_property
    def star(self) -> Star:
        fact = self.split.fact_rows.select(*FACT_COLUMNS)
        if self.store_fact:
            fact = materialize(fact, "fact-rows")
        return Star.from_keys(fact, build_dim_time(self.split.fact_rows), self.dealt_products, self.customers.valid)


class AuditFailure(RuntimeError):
    """Raised when staged star tables break a primary- or foreign-key rule."""


class Snapshot(NamedTuple):
    """The folders that make up one version of the warehouse."""

    version: str
    fact: list[str]
    enriched: list[str]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def current_snapshot(spark: SparkSession, warehouse_dir: str) -> Snapshot:
    """The version published last."""
    published = spark.read.schema(PUBLISHED_SCHEMA).json(table_path(warehouse_dir, "published"))
    latest = published.orderBy(F.desc("published_at")).first()
    return Snapshot(latest.version, latest.fact or [], latest.enriched or [])


def fact_files(spark: SparkSession, warehouse_dir: str, folders: list[str]) -> DataFrame:
    """Fact rows of the given folders, with the version and order year that name each folder."""
    if not folders:
        return spark.createDataFrame([], FACT_SCHEMA)
    root = table_path(warehouse_dir, "fact_sales")
    return spark.read.schema(FACT_SCHEMA).option("basePath", root).parquet(*[table_path(root, f) for f in folders])


def read_star(spark: SparkSession, warehouse_dir: str, snapshot: Snapshot | None = None) -> Star:
    """The published star (or a given version) as DataFrames; the fact keeps its order date."""
    snapshot = snapshot or current_snapshot(spark, warehouse_dir)
    root = table_path(warehouse_dir, f"star/{snapshot.version}")
    return Star(
        fact=fact_files(spark, warehouse_dir, snapshot.fact).select(*FACT_COLUMNS, "order_year"),
        **{name: spark.read.parquet(table_path(root, name)) for name in DIMENSIONS},
    )


def read_fact_sales(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The published fact: surrogate key, keys and measures."""
    folders = current_snapshot(spark, warehouse_dir).fact
    return fact_files(spark, warehouse_dir, folders).select(*FACT_SALES_COLUMNS)


def read_enriched_sales(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The published enriched rows."""
    return enriched_files(spark, warehouse_dir, current_snapshot(spark, warehouse_dir).enriched)


def enriched_files(spark: SparkSession, warehouse_dir: str, folders: list[str]) -> DataFrame:
    return spark.read.parquet(*[table_path(warehouse_dir, f"enriched_sales/{f}") for f in folders]).select(*ENRICHED_COLUMNS)


def _remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created, through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def _quarantine_rows(*named: tuple[str, DataFrame]) -> DataFrame:
    """Feed rows that failed cleaning, one schema for all feeds: source, reason, row as JSON."""
    parts = [
        df.select(F.lit(source).alias("source"), F.col("reason"), F.to_json(F.struct(*[c for c in df.columns if c != "reason"])).alias("row"))
        for source, df in named
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_fact(spark: SparkSession, warehouse_dir: str, version: str, fact_sales: DataFrame) -> list[str]:
    """Write fact rows by order year and return the folders made, one a year."""
    folder = f"version={version}"
    path = table_path(warehouse_dir, f"fact_sales/{folder}")
    fact_sales.select(*FACT_SALES_COLUMNS, "order_date").withColumn("order_year", F.year("order_date")).write.partitionBy(
        "order_year"
    ).parquet(path)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    years = sorted(f.getPath().getName() for f in fs.listStatus(hadoop_path) if f.isDirectory())
    return [f"{folder}/{year}" for year in years if year.startswith("order_year=")]


def begin_version(warehouse_dir: str) -> str:
    """A name for the version that this run begins."""
    version = uuid.uuid4().hex
    _written_here.add((warehouse_dir.rstrip("/"), version))
    return version


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.parquet(path)


def remove_version(spark: SparkSession, warehouse_dir: str, version: str) -> None:
    """Delete the folders of a version that this run began and did not publish."""
    for name in (f"star/{version}", f"fact_sales/version={version}", f"enriched_sales/version={version}"):
        _remove_path(spark, table_path(warehouse_dir, name))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none if it doesn't exist."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(hadoop_path) if f.isDirectory()] if fs.exists(hadoop_path) else []


def clear_superseded(spark: SparkSession, warehouse_dir: str) -> list[str]:
    """Remove what replaced versions left in the warehouse and return the folders removed.

    A folder stays if the version published last names it: after a refresh, that
    includes fact and enriched rows of versions before. Only versions written by this process
    are cleared; what other runs wrote is never touched. Run it when no reader
    still works on a replaced version.
    """
    current = current_snapshot(spark, warehouse_dir)
    used = {f"star/{current.version}", *(f"fact_sales/{f}" for f in current.fact), *(f"enriched_sales/{f}" for f in current.enriched)}
    removed = []
    for root, version in sorted(_written_here):
        if root != warehouse_dir.rstrip("/"):
            continue
        fact = f"fact_sales/version={version}"
        years = [f"{fact}/{name}" for name in subfolders(spark, table_path(root, fact)) if name.startswith("order_year=")]
        places = [f"star/{version}", f"enriched_sales/version={version}", f"audit_problems/{version}"]
        unused = [f for f in years if f not in used]
        places += [fact] if unused == years else unused
        for place in places:
            parent, name = place.rsplit("/", 1)
            if place not in used and name in subfolders(spark, table_path(root, parent)):
                _remove_path(spark, table_path(root, place))
                removed.append(place)
    return removed


def holds_version(spark: SparkSession, warehouse_dir: str, version: str) -> bool:
    """Whether any table folder of a version is still in the warehouse."""
    places = (("star", version), ("fact_sales", f"version={version}"), ("enriched_sales", f"version={version}"))
    return any(name in subfolders(spark, table_path(warehouse_dir, parent)) for parent, name in places)


def audit_and_publish(
    spark: SparkSession, warehouse_dir: str, star: Star, snapshot: Snapshot, extra: dict[str, DataFrame]
) -> DataFrame:
    """Write the dimensions and ``extra`` tables of a version, audit its keys, and publish it.

    The fact and enriched rows of the snapshot are written already. When a key
    rule is broken nothing is published, and ``audit_problems/<version>`` lists
    every problem. Returns one row per star table with its row count.
    """
    staging = table_path(warehouse_dir, f"star/{snapshot.version}")
    for name, df in {**extra, **{name: getattr(star, name) for name in DIMENSIONS}}.items():
        df.write.parquet(table_path(staging, name))

    staged = read_star(spark, warehouse_dir, snapshot)
    problems = dimension_key_problems(staged).unionByName(
        star_foreign_key_problems(staged).select(
            F.col("relationship").alias("check"), F.col("key_value"), F.col("fact_rows").alias("rows")
        )
    )
    report = table_path(warehouse_dir, f"audit_problems/{snapshot.version}")
    found = write_and_read(spark, problems, report).count()
    if found:
        raise AuditFailure(f"star audit failed, nothing published: {found} problems, all listed in {report}")
    _remove_path(spark, report)

    counts = [(name, getattr(staged, name).count()) for name in DIMENSIONS] + [("fact_sales", staged.fact.count())]
    line = (time.time_ns(), snapshot.version, snapshot.fact, snapshot.enriched)
    spark.createDataFrame([line], PUBLISHED_SCHEMA).coalesce(1).write.mode("append").json(table_path(warehouse_dir, "published"))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def build_warehouse(spark: SparkSession, feeds: Feeds, warehouse_dir: str) -> DataFrame:
    """Full rebuild of all tables from the raw feeds, published together.

    Each step reads what the step before it wrote, so cleaning and enrichment
    run once. The fact's surrogate keys follow the content, so a rebuild on the
    same input gives identical tables. Returns one row per star table with its
    row count.
    """
    build = WarehouseBuild(feeds)
    version = begin_version(warehouse_dir)
    staging = table_path(warehouse_dir, f"star/{version}")
    try:
        products = write_and_read(spark, build.products.valid, table_path(staging, "products"))
        customers = write_and_read(spark, build.customers.valid, table_path(staging, "customers"))
        enriched_folder = f"version={version}"
        enrich_transactions(build.transactions.valid, products, customers).write.parquet(
            table_path(warehouse_dir, f"enriched_sales/{enriched_folder}")
        )
        split = split_fact_rows(enriched_files(spark, warehouse_dir, [enriched_folder]))
        folders = write_fact(spark, warehouse_dir, version, with_surrogate_key(split.fact_rows.select(*FACT_COLUMNS)))
        fact = fact_files(spark, warehouse_dir, folders)
        quarantine = _quarantine_rows(
            ("product_feed", build.products.quarantine),
            ("customer_feed", build.customers.quarantine),
            ("transaction_feed", build.transactions.quarantine),
        )
        return audit_and_publish(
            spark,
            warehouse_dir,
            Star.from_keys(fact, build_dim_time(split.fact_rows), products, customers),
            Snapshot(version, folders, [enriched_folder]),
            {"rejected_sales": split.rejected, "quarantine": quarantine},
        )
    except Exception:
        remove_version(spark, warehouse_dir, version)
        raise


def refresh_warehouse(
    spark: SparkSession,
    warehouse_dir: str,
    new_transactions: DataFrame,
    products: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Add newly received raw transaction rows to the published tables without a rebuild.

    * New rows are conformed and enriched against the masters, and written as
      further folders of ``enriched_sales`` and ``fact_sales``.
    * Only orders touched by the new rows are re-judged on dates: their known
      (date, time id) pairs from the time dimension are combined with the new
      ones. An order that now carries two pairs is dropped; the fact folders
      that hold its rows are written anew without them, all others stay as they
      are. Orders dropped before stay dropped.
    * Kept old fact rows keep their surrogate keys; new fact rows are numbered
      above the old maximum.
    * Dimensions are derived from the keys of the whole fact and the masters,
      which is what a full build gives.

    The new version is audited and published like a full build.
    """
    old = current_snapshot(spark, warehouse_dir)
    version = begin_version(warehouse_dir)
    staging = table_path(warehouse_dir, f"star/{version}")
    try:
        old_root = table_path(warehouse_dir, f"star/{old.version}")
        old_fact = fact_files(spark, warehouse_dir, old.fact)
        old_time = spark.read.parquet(table_path(old_root, "dim_time"))
        old_rejected = spark.read.parquet(table_path(old_root, "rejected_sales"))
        old_quarantine = spark.read.parquet(table_path(old_root, "quarantine"))
        products = write_and_read(spark, products, table_path(staging, "products"))
        customers = write_and_read(spark, customers, table_path(staging, "customers"))

        conformed = conform_transactions(new_transactions)
        enriched_folder = f"version={version}"
        enrich_transactions(conformed.valid, products, customers).write.parquet(
            table_path(warehouse_dir, f"enriched_sales/{enriched_folder}")
        )
        delta = enriched_files(spark, warehouse_dir, [enriched_folder])

        known = delta.where(F.col("product_price").isNotNull())
        day = F.coalesce(F.unix_date("order_date"), F.lit(_NULL_DAY))
        delta_pairs = known.select("order_id", day.alias("_day"), "time_id").distinct()
        affected = delta_pairs.select("order_id").distinct()
        old_pairs = old_time.join(affected, "order_id", "left_semi").select("order_id", day.alias("_day"), "time_id")
        conflicting = materialize(
            old_pairs.unionByName(delta_pairs)
            .distinct()
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("_pairs"))
            .where(F.col("_pairs") > 1)
            .select("order_id"),
            "conflicting-orders",
        )
        before = old_rejected.where(F.col("reason") == "conflicting_order_dates").select("order_id").distinct()
        dropped = conflicting.unionByName(before.join(affected, "order_id", "left_semi")).distinct()

        # One folder per version and year, so this list stays short.
        year = F.coalesce(F.col("order_year").cast("string"), F.lit(_NULL_YEAR))
        stale = {
            r.folder
            for r in old_fact.join(conflicting, "order_id", "left_semi")
            .select(F.concat(F.lit("version="), "version", F.lit("/order_year="), year).alias("folder"))
            .distinct()
            .collect()
        }
        kept = fact_files(spark, warehouse_dir, sorted(stale)).join(conflicting, "order_id", "left_anti")
        new_rows = known.join(dropped, "order_id", "left_anti")
        max_sk = old_fact.agg(F.max("sales_sk")).first()[0] or 0
        new_fact = with_surrogate_key(new_rows.select(*FACT_COLUMNS), first_key=max_sk + 1)
        columns = [*FACT_SALES_COLUMNS, "order_date"]
        written = write_fact(spark, warehouse_dir, version, kept.select(*columns).unionByName(new_fact.select(*columns)))
        folders = [f for f in old.fact if f not in stale] + written
        fact = fact_files(spark, warehouse_dir, folders)

        newly_dropped_old = (
            enriched_files(spark, warehouse_dir, old.enriched)
            .join(conflicting.join(before, "order_id", "left_anti"), "order_id", "left_semi")
            .where(F.col("product_price").isNotNull())
        )
        conflict = F.lit("conflicting_order_dates")
        rejected = (
            old_rejected.unionByName(
                delta.where(F.col("product_price").isNull()).withColumn("reason", F.lit("unknown_product"))
            )
            .unionByName(known.join(dropped, "order_id", "left_semi").withColumn("reason", conflict))
            .unionByName(newly_dropped_old.select(*ENRICHED_COLUMNS).withColumn("reason", conflict))
        )
        quarantine = old_quarantine.unionByName(_quarantine_rows(("transaction_feed", conformed.quarantine)))

        kept_time = old_time.join(conflicting, "order_id", "left_anti")
        added_time = build_dim_time(new_rows).join(kept_time.select("order_id"), "order_id", "left_anti")
        return audit_and_publish(
            spark,
            warehouse_dir,
            Star.from_keys(fact, kept_time.unionByName(added_time), products, customers),
            Snapshot(version, folders, [*old.enriched, enriched_folder]),
            {"rejected_sales": rejected, "quarantine": quarantine},
        )
    except Exception:
        remove_version(spark, warehouse_dir, version)
        raise


# Reference SQL (DuckDB) stating what the queries of this module return; the tests compare them.

BUILD_WAREHOUSE_SQL = (
    STAR_BASE_SQL
    + """
SELECT 'dim_customer' AS table_name, count(*)::BIGINT AS row_count FROM dim_customer
UNION ALL SELECT 'dim_product', count(*)::BIGINT FROM dim_product
UNION ALL SELECT 'dim_supplier', count(*)::BIGINT FROM dim_supplier
UNION ALL SELECT 'dim_store', count(*)::BIGINT FROM dim_store
UNION ALL SELECT 'dim_time', count(*)::BIGINT FROM dim_time
UNION ALL SELECT 'fact_sales', count(*)::BIGINT FROM fact
"""
)
