"""Parsing of delivered CSV files held as raw text lines.

Deliveries arrive as files under ``drop/<site>/<kind>_<YYYYMMDD>_<n>.csv``; the
table ``csv_lines`` has one row per physical line. Master files (products,
customers) are standard CSV: comma separated, optionally double-quoted, ``""``
for a quote inside, and an empty unquoted field or ``\\N`` for NULL. The
transaction reader splits on every comma and gives quotes no meaning. Fields
bind by position, never by header. Parsing runs as JVM-side regular
expressions and higher-order functions, line by line in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.cleaning import Cleaned, conform_transactions

# One CSV field: a quoted field with doubled quotes inside, an unquoted field
# that does not start with a quote, or nothing.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|)'
LINE_PATTERN = rf"^{_FIELD}(?:,{_FIELD})*+\z"
FIELD_PATTERN = rf"(?:^|,)({_FIELD})"
INTEGER_PATTERN = r"^-?[0-9]+\z"
FILE_DATE_PATTERN = r"_([0-9]{8})_[^/]*$"

PRODUCT_FIELDS = [
    "product_id",
    "product_name",
    "product_price",
    "supplier_name",
    "store_id",
    "store_name",
    "supplier_id",
]
CUSTOMER_FIELDS = ["customer_id", "customer_name", "gender"]
TRANSACTION_FIELDS = ["order_id", "order_date", "product_id", "quantity_ordered", "customer_id", "time_id"]


def delivery_lines(csv_lines: DataFrame, kind: str) -> DataFrame:
    """Data lines of one kind of delivery: header, byte-order mark, line end and blanks removed."""
    base = F.regexp_extract(F.col("file_name"), r"[^/]*$", 0)
    text = F.regexp_replace(F.regexp_replace(F.col("line"), "^\ufeff", ""), r"\r\z", "")
    lines = csv_lines.where(base.startswith(f"{kind}_")).select(
        "file_name", "line_no", text.alias("text")
    )
    return lines.where((F.col("line_no") != 1) & (F.col("text") != ""))


def file_date(file_name: Column) -> Column:
    """Delivery date ``YYYYMMDD`` from the file name, as text that sorts by date."""
    return F.regexp_extract(file_name, FILE_DATE_PATTERN, 1)


def _csv_fields(text: Column) -> Column:
    """Fields of a standard CSV line, unquoted, with NULL for empty unquoted fields and ``\\N``."""
    raw = F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(f.startswith('"'), F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"'))
        .when((f == "") | (f == "\\N"), F.lit(None).cast("string"))
        .otherwise(f),
    )


def _integer(field: Column) -> Column:
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def _parse_master(csv_lines: DataFrame, kind: str, names: list[str], id_fields: list[str]) -> Cleaned:
    return master_records(delivery_lines(csv_lines, kind), names, id_fields)


def master_records(lines: DataFrame, names: list[str], id_fields: list[str]) -> Cleaned:
    """Parse data lines (``file_name``, ``line_no``, ``text``) of a master file into typed fields."""
    parsed = lines.select(
        "file_name",
        "line_no",
        "text",
        F.when(F.col("text").rlike(LINE_PATTERN), _csv_fields(F.col("text"))).alias("fields"),
    )
    typed = parsed.select(
        "file_name",
        "line_no",
        "text",
        "fields",
        *[
            (_integer(F.get(F.col("fields"), i)) if name in id_fields else F.get(F.col("fields"), i)).alias(name)
            for i, name in enumerate(names)
        ],
    )
    bad_id = None
    for i, name in enumerate(names):
        if name in id_fields:
            check = F.col(name).isNull()
            bad_id = check if bad_id is None else bad_id | check
    reason = (
        F.when(F.col("fields").isNull(), F.lit("malformed_quotes"))
        .when(F.size("fields") != len(names), F.lit("wrong_field_count"))
        .when(bad_id, F.lit("invalid_id"))
    )
    flagged = typed.withColumn("reason", reason)
    valid = flagged.where(F.col("reason").isNull()).select("file_name", "line_no", *names)
    quarantine = flagged.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", F.col("text").alias("line"), "reason"
    )
    return Cleaned(valid, quarantine)


def read_product_csv_files(csv_lines: DataFrame) -> Cleaned:
    """Typed staging rows of delivered product files; price stays raw text.

    A record needs exactly seven fields with integer product, store and
    supplier ids (leading zeros allowed); other lines are quarantined.
    """
    return _parse_master(csv_lines, "products", PRODUCT_FIELDS, ["product_id", "store_id", "supplier_id"])


def read_customer_csv_files(csv_lines: DataFrame) -> Cleaned:
    """Typed rows of delivered customer files: exactly three fields and an integer id."""
    return _parse_master(csv_lines, "customers", CUSTOMER_FIELDS, ["customer_id"])


def read_transaction_csv_files(csv_lines: DataFrame) -> Cleaned:
    """Records of delivered transaction files, conformed like the transaction feed.

    Fields split on every comma; quotes carry no meaning. Lines with fewer than
    six fields are quarantined and extra fields are ignored. Ids must be
    integer text; then the conforming rules of the feed apply.
    """
    return transaction_records(delivery_lines(csv_lines, "transactions"))


def transaction_records(lines: DataFrame) -> Cleaned:
    """Split data lines (``file_name``, ``line_no``, ``text``) into conformed transaction records."""
    split = lines.select("file_name", "line_no", "text", F.split(F.col("text"), ",", -1).alias("fields"))
    raw = split.select(
        "file_name",
        "line_no",
        "text",
        F.size("fields").alias("n_fields"),
        *[F.nullif(F.get(F.col("fields"), i), F.lit("")).alias(name) for i, name in enumerate(TRANSACTION_FIELDS)],
    )
    id_fields = ["order_id", "product_id", "customer_id", "time_id"]
    bad_id = None
    for name in id_fields:
        check = F.col(name).isNotNull() & ~F.col(name).rlike(INTEGER_PATTERN)
        bad_id = check if bad_id is None else bad_id | check
    pre_reason = F.when(F.col("n_fields") < 6, F.lit("short_line")).when(bad_id, F.lit("invalid_id"))
    staged = raw.withColumn("pre_reason", pre_reason)
    typed = staged.where(F.col("pre_reason").isNull()).select(
        *[F.col(n).try_cast("bigint").alias(n) if n in id_fields else F.col(n) for n in TRANSACTION_FIELDS],
        "file_name",
        "line_no",
        "text",
    )
    conformed = conform_transactions(typed, keep=("file_name", "line_no", "text"))
    valid = conformed.valid.select("file_name", "line_no", *TRANSACTION_FIELDS)
    quarantine = staged.where(F.col("pre_reason").isNotNull()).select(
        "file_name", "line_no", F.col("text").alias("line"), F.col("pre_reason").alias("reason")
    ).unionByName(
        conformed.quarantine.select("file_name", "line_no", F.col("text").alias("line"), "reason")
    )
    return Cleaned(valid, quarantine)


# Reading delivered files straight from storage, as text lines: a line is a
# record, the header is recognised by its text, fields bind by position.

MASTER_HEADERS = {
    "products": "productID,productName,productPrice,supplierName,storeID,storeName,supplierID",
    "customers": "customer_id,customer_name,gender",
}
_MASTER_FIELDS = {
    "products": (PRODUCT_FIELDS, ["product_id", "store_id", "supplier_id"]),
    "customers": (CUSTOMER_FIELDS, ["customer_id"]),
}


def _file_lines(spark, path: str) -> DataFrame:
    """Data lines of text files without the first line of each file, whatever its text, and without blank lines.

    Files are split across tasks like any text input, so line numbers are not
    known and ``line_no`` is NULL.
    """
    text = F.regexp_replace(F.col("value"), r"\r\z", "")
    # With a separator that text never holds and no quotes, each line is one column and headers are skipped.
    whole = spark.read.schema("value string").option("header", True).option("sep", "\u0001").option("quote", "")
    lines = whole.csv(path).select(
        F.input_file_name().alias("file_name"), F.lit(None).cast("bigint").alias("line_no"), text.alias("text")
    )
    return lines.where(F.col("text") != "")


def read_master_csv(spark, path: str, kind: str) -> Cleaned:
    """Read master CSV files (``kind`` is ``products`` or ``customers``) from storage.

    Same rules as the delivered-line parsers: double quotes enclose fields,
    a doubled quote stands for one, an empty unquoted field or ``\\N`` is NULL,
    and lines with the wrong number of fields or non-integer ids are quarantined.
    """
    names, ids = _MASTER_FIELDS[kind]
    return master_records(_file_lines(spark, path), names, ids)


TRANSACTION_HEADER = "Order ID,Order Date,ProductID,Quantity Ordered,customer_id,time_id"


def read_transaction_csv(spark, path: str) -> Cleaned:
    """Read transaction files from storage: split on every comma, first six fields by position.

    Short lines and failed conversions are quarantined, as for delivered lines.
    """
    return transaction_records(_file_lines(spark, path))


# Reference SQL (DuckDB) stating what the queries of this module return; the tests compare them.

DELIVERY_LINES_SQL = r"""
lines AS (
    SELECT file_name, line_no,
        regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '') AS text,
        regexp_extract(file_name, '[^/]*$', 0) AS base
    FROM csv_lines
)"""

# One CSV field: quoted with doubled quotes inside, unquoted not starting with a quote, or empty.
_CSV_FIELD = r'(?:"[^"]*(?:""[^"]*)*"|[^,"][^,]*|)'

def _csv_master_sql(kind: str, names: list[str], ids: list[str]) -> str:
    n = len(names)
    cols = []
    for i, name in enumerate(names, start=1):
        field = f"fields[{i}]"
        if name in ids:
            cols.append(
                f"CASE WHEN regexp_full_match({field}, '-?[0-9]+') THEN TRY_CAST({field} AS BIGINT) END AS {name}"
            )
        else:
            cols.append(f"{field} AS {name}")
    id_checks = " AND ".join(f"{name} IS NOT NULL" for name in ids)
    return (
        "WITH "
        + DELIVERY_LINES_SQL
        + f""",
kept AS (
    SELECT * FROM lines WHERE starts_with(base, '{kind}_') AND line_no <> 1 AND text <> ''
      AND regexp_full_match(text, '{_CSV_FIELD}(?:,{_CSV_FIELD})*')
),
split AS (
    SELECT file_name, line_no, list_transform(
        regexp_extract_all(text, '(?:^|,)({_CSV_FIELD})', 1),
        lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"')
                  WHEN x = '' OR x = '\\N' THEN NULL ELSE x END) AS fields
    FROM kept
),
typed AS (SELECT file_name, line_no, {", ".join(cols)} FROM split WHERE len(fields) = {n})
SELECT * FROM typed WHERE {id_checks}
"""
    )

READ_PRODUCT_CSV_FILES_SQL = _csv_master_sql(
    "products",
    ["product_id", "product_name", "product_price", "supplier_name", "store_id", "store_name", "supplier_id"],
    ["product_id", "store_id", "supplier_id"],
)

READ_CUSTOMER_CSV_FILES_SQL = _csv_master_sql("customers", ["customer_id", "customer_name", "gender"], ["customer_id"])

READ_TRANSACTION_CSV_FILES_SQL = (
    "WITH "
    + DELIVERY_LINES_SQL
    + r""",
kept AS (
    SELECT file_name, line_no, string_split(text, ',') AS f FROM lines
    WHERE starts_with(base, 'transactions_') AND line_no <> 1 AND text <> ''
),
raw AS (
    SELECT file_name, line_no, nullif(f[1], '') AS order_id, nullif(f[2], '') AS order_date,
        nullif(f[3], '') AS product_id, nullif(f[4], '') AS quantity_ordered, nullif(f[5], '') AS customer_id,
        nullif(f[6], '') AS time_id
    FROM kept WHERE len(f) >= 6
),
ids_ok AS (
    SELECT * FROM raw
    WHERE (order_id IS NULL OR regexp_full_match(order_id, '-?[0-9]+'))
      AND (product_id IS NULL OR regexp_full_match(product_id, '-?[0-9]+'))
      AND (customer_id IS NULL OR regexp_full_match(customer_id, '-?[0-9]+'))
      AND (time_id IS NULL OR regexp_full_match(time_id, '-?[0-9]+'))
),
parsed AS (
    SELECT file_name, line_no, TRY_CAST(order_id AS BIGINT) AS order_id, order_date AS raw_date,
        CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
             THEN TRY_CAST(substr(order_date, 1, 10) AS DATE) END AS order_date,
        TRY_CAST(product_id AS BIGINT) AS product_id,
        regexp_replace(quantity_ordered, '^\s+|\s+$', '', 'g') AS q,
        TRY_CAST(customer_id AS BIGINT) AS customer_id, TRY_CAST(time_id AS BIGINT) AS time_id
    FROM ids_ok
)
SELECT file_name, line_no, order_id, order_date, product_id, CAST(q AS INTEGER) AS quantity_ordered, customer_id, time_id
FROM parsed
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL AND time_id IS NOT NULL
  AND regexp_full_match(coalesce(q, ''), '-?[0-9]+') AND TRY_CAST(q AS INTEGER) IS NOT NULL
  AND (raw_date IS NULL OR order_date IS NOT NULL)
"""
)
