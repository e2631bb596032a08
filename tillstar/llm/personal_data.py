"""Finding personal data: many proposed spans, chosen by gradient-boosted trees.

Strict rules find mail and network addresses, card and phone numbers. They miss some:
two numbers side by side read as one, or an address with an accent. Looser patterns
therefore propose further, overlapping spans. Boosted trees learn from the
strict finds how such data look and where they stand, and score all proposals.
A threshold for each kind, set on documents the trees haven't seen, says which
are added to the strict finds.

Everything runs as SQL expressions and Spark ML. The trees see only a table of the
distinct feature values with their counts, whose size doesn't grow with the text.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.tables import held_out_ids, read_table, stored

KINDS = ("email", "ip", "card", "phone")
#: Patterns that propose spans: the number of the kind in ``KINDS``, whether it is the strict rule, the pattern.
PATTERNS = (
    (0, True, r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    (1, True, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    (2, True, r"[0-9](?:[\x20-]?[0-9])++"),
    (3, True, r"\+[0-9][\x20().0-9-]+[0-9]"),
    (0, False, r"(?:(?<![\p{L}\p{N}._%+-])|\G)[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"),
    (1, False, r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])"),
    (2, False, r"(?<![0-9])[0-9]{13,19}(?![0-9])"),
    (2, False, r"(?<![0-9])[0-9]{4}(?:[\x20-][0-9]{4}){3}(?![0-9])"),
    (3, False, r"(?<![0-9])(?:\+?[0-9]{1,3}[\x20.-])?\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-]?[0-9]{4}(?![0-9])"),
)
#: Words that announce such data, looked for in the characters before a span.
CUES = r"(?i)(mail|contact|call|tel|phone|fax|mobile|card|visa|host|server|address)[^\p{L}]*$"
CONTEXT = 24
#: Part of the spans that score alike and must be strict finds for the others to be added.
PRECISION = 0.9
LEVELS = 20
TREES, DEPTH = 10, 4


def _spans(text: Column) -> Column:
    """All spans that the patterns propose in a text, each with the text between it and the one before."""

    def found(number: int, pattern: str) -> Column:
        matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        between = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))
        parts = F.transform(
            between,
            lambda x: F.struct(
                F.lit(number).alias("pattern"),
                F.char_length(x["gap"]).alias("gap"),
                F.right(x["gap"], F.lit(CONTEXT)).alias("before"),
                F.left(x["gap"], F.lit(1)).alias("after"),
                x["match"].alias("match"),
            ),
        )
        return F.when(F.size(matches) > 0, parts).otherwise(F.slice(parts, 1, 0))

    every = F.flatten(F.array(*[found(i, pattern) for i, (_, _, pattern) in enumerate(PATTERNS)]))
    return F.when(text.rlike("[0-9@]"), every)


def luhn_valid(digits: Column) -> Column:
    """Whether up to 19 digits pass the Luhn check: every second one from the right counts twice, less 9 above 9."""
    padded = F.lpad(digits, 19, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    places = [F.substring(padded if i % 2 else doubled, i, 1).cast("int") for i in range(1, 20)]
    return reduce(add, places) % 10 == 0


def _proposed(documents: DataFrame) -> DataFrame:
    """One row for each distinct proposed span: ``row, doc_id, kind, start, end, strict`` and its features."""
    order = Window.partitionBy("row", "pattern").orderBy("at")
    size = F.coalesce(F.char_length("match"), F.lit(0))
    parts = documents.select("row", "doc_id", F.posexplode("found").alias("at", "part")).select("row", "doc_id", "at", "part.*")
    placed = parts.select(
        "row", "doc_id", "pattern", "match", "before", F.sum(F.col("gap") + size).over(order).alias("end"), F.lead("after").over(order).alias("after")
    ).where("match IS NOT NULL")
    kind = F.element_at(F.array(*[F.lit(k) for k, _, _ in PATTERNS]), F.col("pattern") + 1)
    strict = F.element_at(F.array(*[F.lit(s) for _, s, _ in PATTERNS]), F.col("pattern") + 1)
    digits = F.regexp_replace("match", "[^0-9]", "")
    read = placed.select("*", kind.alias("kind"), strict.alias("rule"), digits.alias("digits"), F.char_length(digits).alias("n_digits"))
    parts_fit = F.forall(F.split("match", r"\."), lambda p: F.coalesce(p.try_cast("int"), F.lit(256)) <= 255)
    card = F.col("n_digits").between(16, 19) & luhn_valid(F.col("digits"))
    valid = (
        F.when(F.col("kind") == 0, True)
        .when(F.col("kind") == 1, parts_fit)
        .when(F.col("kind") == 2, card)
        .otherwise(F.col("n_digits").between(8, 15))
    )
    spans = read.withColumn("valid", valid).groupBy("row", "doc_id", "kind", (F.col("end") - F.char_length("match")).alias("start"), "end", "match", "n_digits", "valid")
    return spans.agg(F.max(F.col("rule") & F.col("valid")).alias("strict"), F.max("before").alias("before"), F.max("after").alias("after"))


def _sort_of(character: Column) -> Column:
    """0 for none, 1 for white space, 2 for a letter, 3 for a digit, 4 for anything else."""
    shapes = F.when(F.coalesce(character, F.lit("")) == "", 0).when(character.rlike(r"\s"), 1)
    return shapes.when(character.rlike(r"\p{L}"), 2).when(character.rlike(r"\p{N}"), 3).otherwise(4)


def _with_features(spans: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add what the trees see of a span: its format, and what stands around it."""
    features = {
        "f_kind": F.col("kind"),
        "f_valid": F.col("valid").cast("int"),
        "f_digits": F.least("n_digits", F.lit(24)),
        "f_signs": F.least(F.char_length(F.regexp_replace("match", r"[\p{L}\p{N}]", "")), F.lit(12)),
        "f_groups": F.least(F.regexp_count("match", F.lit("[0-9]+")), F.lit(8)),
        "f_plus": F.col("match").startswith("+").cast("int"),
        "f_before": _sort_of(F.right("before", F.lit(1))),
        "f_after": _sort_of(F.col("after")),
        "f_cue": F.col("before").rlike(CUES).cast("int"),
    }
    return spans.withColumns({name: value.cast("int") for name, value in features.items()}), list(features)


def _accepted(spans: DataFrame) -> DataFrame:
    """``spans`` that aren't strict finds but score like them."""
    spans, names = _with_features(spans)
    held_out = held_out_ids(0).alias("held_out")
    cells = spans.groupBy(*names, held_out).agg(F.count("*").cast("double").alias("n"), F.sum(F.col("strict").cast("double")).alias("good"))
    cells = stored(cells, "span-features")
    sides = ((1.0, F.col("good")), (0.0, F.col("n") - F.col("good")))
    label = F.explode(F.array(*[F.struct(F.lit(side).alias("label"), weight.alias("weight")) for side, weight in sides]))
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    examples = assembler.transform(cells.where("NOT held_out")).select("features", label.alias("example")).select("features", "example.*")
    examples = examples.where("weight > 0")
    if examples.select("label").distinct().count() < 2:
        return spans.where("false")
    trees = GBTClassifier(labelCol="label", weightCol="weight", maxIter=TREES, maxDepth=DEPTH, seed=11).fit(examples)
    level = F.floor(vector_to_array("probability")[1] * LEVELS).alias("level")
    scored = stored(trees.transform(assembler.transform(cells)).select(*names, "held_out", "n", "good", level), "scored-features")
    levels = scored.where("held_out").groupBy("f_kind", "level").agg((F.sum("good") / F.sum("n")).alias("right"))
    from_top = Window.partitionBy("f_kind").orderBy(F.desc("level"))
    enough = levels.withColumn("least", F.min("right").over(from_top)).where(F.col("least") >= PRECISION)
    thresholds = enough.groupBy("f_kind").agg(F.min("level").alias("threshold"))
    chosen = scored.join(thresholds, "f_kind").where("level >= threshold").select(*names).distinct()
    return spans.where("NOT strict").join(chosen, names, "left_semi")


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each of ``docs`` (``doc_id, text``): ``doc_id, spans``.

    ``spans`` is an array of ``kind, start, end, strict``, sorted by kind (as in ``KINDS``, by
    number) and start. Positions count code points; ``end`` is exclusive. Strict finds always
    stay; an added span that lies inside another is left out. There is one row for each row of
    ``docs``, with an empty array where nothing is found, as in null and empty texts. Equal
    texts get equal spans, whatever their ids; other columns play no part. Where the strict rules
    find nothing, nothing is learned or added.
    """
    text = F.coalesce("text", F.lit(""))
    documents = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), _spans(text).alias("found"))
    documents = stored(documents, "proposed-spans")
    spans = stored(_proposed(documents.where("size(found) > 0")), "distinct-spans")
    columns = ("row", "kind", "start", "end", "strict")
    chosen = spans.where("strict").select(*columns).unionByName(_accepted(spans).select(*columns))
    before = Window.partitionBy("row").orderBy("start", F.desc("end"), F.desc("strict"), "kind").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.max("end").over(before) >= F.col("end"), F.lit(False))
    kept = chosen.withColumn("inside", inside).where("strict OR NOT inside")
    span = F.struct("kind", F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"), "strict")
    by_row = kept.groupBy(F.col("row").alias("_row")).agg(F.sort_array(F.collect_list(span)).alias("spans"))
    joined = documents.select("row", "doc_id").join(by_row, F.col("row") == F.col("_row"), "left")
    none = F.array().cast("array<struct<kind:int,start:bigint,end:bigint,strict:boolean>>")
    return joined.select("doc_id", F.coalesce("spans", none).alias("spans"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: strict finds by kind, their digest, and all spans."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    strict = F.filter("spans", lambda s: s["strict"])
    kinds = F.transform(strict, lambda s: s["kind"])
    counts = [F.size(kinds).cast("long") - F.size(F.array_remove(kinds, k)) for k in range(len(KINDS))]
    counts = [n.alias(f"n_{name}") for n, name in zip(counts, KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(strict), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
