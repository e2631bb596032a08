"""Near-duplicate documents: MinHash signatures met by a multi-index Hamming join.

A signature has one byte for each of 80 minimum hashes of a document's shingles; two
documents differ in a byte about as often as their shingle sets do. Signatures are
split into 16 chunks of five bytes. Two signatures that differ in at most 31 bytes
have a chunk with at most one difference, so they share a key made of that chunk
without one of its bytes. Every pair within that distance is therefore met.

Documents with equal sets count as one. Those that share a key are first linked to
the key's smallest document; only where a key still joins different components are
its other pairs compared, each once. Sets with too many shingles of their own to be
like any other are left out before. Every link is confirmed on the whole sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.components import connected_components
from tillstar.llm.tables import read_table, stored
from tillstar.llm.words import Texts, mixed, runs_of, text_steps, within_texts, word_hashes

SHINGLE = 5
LIKE = 80
CHUNKS, CHUNK = 16, 5
FARTHEST = 2 * CHUNKS - 1
#: Signatures this close belong to sets that are alike, most likely.
NEAR = 12
ROUNDS = 2

_factors = np.random.default_rng(3).integers(1, 1 << 31, CHUNKS * CHUNK, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order, and where each text's begin. A shorter text is one shingle."""
    words, first = word_hashes(texts, lower=True)
    start, text = within_texts(first, size)
    keys = runs_of(words, size)[start]
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < size))
    whole = [runs_of(words[first[i] : first[i + 1]], first[i + 1] - first[i])[0] + np.uint64(first[i + 1] - first[i]) for i in short]
    keys, text = np.append(keys, np.array(whole, np.uint64)), np.append(text, short)
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    return keys[new], np.searchsorted(text[new], np.arange(len(first)))


def signatures(keys: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Signature chunks of non-empty sets, one row each; a chunk holds its bytes in one number."""
    short = mixed(keys).astype(np.uint32)
    out = np.zeros((len(begins), CHUNKS), np.int64)
    for i, factor in enumerate(_factors):
        least = np.minimum.reduceat(short * factor, begins)
        out[:, i // CHUNK] |= ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.int64) << 8 * (i % CHUNK)
    return out


SIGNED = "row long, doc_id long, n_shingles long, set_key binary, chunks array<long>, shingles binary"


def _sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for texts in text_steps(batch.column("text")):
                keys, begins = shingle_sets(texts, size)
                counts, n = np.diff(begins), len(begins) - 1
                chunks = np.zeros((n, CHUNKS), np.int64)
                if len(keys):
                    chunks[counts > 0] = signatures(keys, begins[:-1][counts > 0])
                sets = [keys[a:b] for a, b in zip(begins, begins[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row + np.arange(n)),
                        batch.column("doc_id").slice(texts.row, n),
                        pa.array(counts.astype(np.int64)),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * CHUNKS, pa.int32()), pa.array(chunks.ravel())),
                        pa.array([np.sort(s.astype(np.uint32)).tobytes() for s in sets], pa.binary()),
                    ],
                    names=["row", "doc_id", "n_shingles", "set_key", "chunks", "shingles"],
                )
                row += n

    return run


def chunk_keys(chunks: str) -> Column:
    """All keys of a signature: each chunk without each of its bytes, marked with the number of both."""
    return F.expr(
        f"""transform(sequence(0, {CHUNKS * CHUNK - 1}), i ->
            shiftleft(shiftright({chunks}[i div {CHUNK}], 8 * (i % {CHUNK} + 1)), 8 * (i % {CHUNK}))
            | ({chunks}[i div {CHUNK}] & (shiftleft(1L, 8 * (i % {CHUNK})) - 1)) | shiftleft(bigint(i), 32))"""
    )


def chunk_distances(a: str, b: str) -> Column:
    """In how many bytes each chunk of two signatures differs."""

    def distance(x: Column, y: Column) -> Column:
        x = x.bitwiseXOR(y)
        for shift in (4, 2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        return F.bit_count(x.bitwiseAND(F.lit(0x0101010101)))

    return F.zip_with(a, b, distance)


def signature_distance(a: str, b: str) -> Column:
    """In how many bytes two signatures differ."""
    return F.aggregate(chunk_distances(a, b), F.lit(0), lambda total, d: total + d)


def meets_first(key: str, a: str, b: str) -> Column:
    """Whether ``key`` is the first of the keys that two signatures share."""
    number = F.shiftright(key, 32).cast("int")
    chunk, left_out = F.floor(number / CHUNK).cast("int"), number % CHUNK
    close = F.transform(chunk_distances(a, b), lambda d: F.least(d, F.lit(2)))
    first = F.array_position(F.transform(close, lambda d: d <= 1), True) - 1
    return (first == chunk) & ((left_out == 0) | (F.get(close, chunk) == 1))


def _alike(like: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b, n, m in zip(*(batch.column(c).to_pylist() for c in ("set_a", "set_b", "n_a", "n_b"))):
                same = len(np.intersect1d(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)))
                keep.append(100 * same >= like * (n + m - same))
            yield pa.RecordBatch.from_arrays([batch.column("u"), batch.column("v")], names=["u", "v"]).filter(pa.array(keep, pa.bool_()))

    return run


def _confirmed(pairs: DataFrame, signed: DataFrame, like: int, name: str) -> DataFrame:
    """The pairs (``u, v``) whose whole sets are alike."""
    for node, side in (("u", "a"), ("v", "b")):
        sets = signed.select(F.col("row").alias(node), F.col("n_shingles").alias(f"n_{side}"), F.col("shingles").alias(f"set_{side}"))
        pairs = pairs.join(sets, node)
    return stored(pairs.mapInArrow(_alike(like), "u long, v long"), name)


def _labelled(members: DataFrame, components: DataFrame | None, node: str, name: str) -> DataFrame:
    """Add the component of ``node`` as ``name``: the node itself where it has no links yet."""
    if components is None:
        return members.withColumn(name, F.col(node))
    known = components.select(F.col("node").alias(node), F.col("component").alias("_component"))
    return members.join(known, node, "left").withColumn(name, F.coalesce("_component", node)).drop("_component")


def _seen_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shingle of a batch once, with how many sets have it and one of them."""
    for batch in batches:
        sets = [np.frombuffer(s, np.uint32) for s in batch.column("shingles").to_pylist()]
        if sets:
            keys, first, counts = np.unique(np.concatenate(sets), return_index=True, return_counts=True)
            rows = np.repeat(batch.column("row").to_numpy(), [len(s) for s in sets])[first]
            arrays = [pa.array(keys.astype(np.int64)), pa.array(rows), pa.array(counts.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(arrays, names=["shingle", "row", "n"])


def _linkable(rest: DataFrame, signed: DataFrame, like: int) -> DataFrame:
    """``rest`` (``key, row, component``) without rows that can't be like another row of their key.

    Two sets share no more than what each has in common with any other set, so the
    shingles that a single set has give a bound for all of its pairs at once. Adds
    ``n_shingles`` and ``common``, the shingles that another set has too.
    """
    sets = signed.select("row", "n_shingles", "shingles").join(rest.select("row").distinct(), "row")
    seen = sets.select("row", "shingles").mapInArrow(_seen_once, "shingle long, row long, n long")
    lone = seen.groupBy("shingle").agg(F.sum("n").alias("n"), F.min("row").alias("row")).where("n = 1")
    lone = lone.groupBy("row").agg(F.count("*").alias("lone"))
    common = (F.col("n_shingles") - F.coalesce("lone", F.lit(0))).alias("common")
    sets = stored(sets.select("row", "n_shingles").join(lone, "row", "left").select("row", "n_shingles", common), "common-shingles")
    rest = rest.select("key", "row", "component").join(sets, "row")
    keys = rest.groupBy("key").agg(
        F.min("n_shingles").alias("fewest"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    other = F.greatest(F.col("fewest"), F.col("n_shingles") * like / 100)
    possible = (100 + like) * F.col("common") >= like * (F.col("n_shingles") + other)
    rest = rest.join(keys.where("low < high"), "key").where(possible)
    return stored(rest.select("key", "row", "component", "n_shingles", "common"), "linkable")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, like: int = LIKE) -> DataFrame:
    """Group ``docs`` (``doc_id, text``) by near-duplicate links.

    A link joins documents whose sets of ``shingle``-word shingles share ``like``
    percent of their union. Returns ``doc_id, n_shingles, component_id, kept``: the
    component is named after its smallest id, whose document is kept. A text with
    fewer words is one shingle; null and empty texts have none and are linked with
    nothing. A row without an id takes part, and names its group only where no
    row has an id. Rows that repeat an id and text are one group, all kept if
    theirs is the smallest id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(docs.mapInArrow(_sign(shingle), SIGNED), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("row").alias("first_row"))
    classes = stored(classes, "equal-sets")
    heads = signed.select("row", "chunks").join(classes.select(F.col("first_row").alias("row")), "row")
    keys = heads.select("row", F.explode(chunk_keys("chunks")).alias("key"))
    met = keys.groupBy("key").agg(F.count("*").alias("n"), F.min("row").alias("head")).where("n > 1").drop("n")
    members = stored(keys.join(met, "key"), "shared-keys")

    chunks = signed.select("row", "chunks")
    stars = members.where("row <> head").select(F.col("row").alias("u"), F.col("head").alias("v")).distinct()
    stars = stars.join(chunks.select(F.col("row").alias("u"), F.col("chunks").alias("a")), "u")
    stars = stars.join(chunks.select(F.col("row").alias("v"), F.col("chunks").alias("b")), "v")
    stars = stored(stars.select("u", "v", signature_distance("a", "b").alias("far")).where(F.col("far") <= FARTHEST), "stars")

    links, components, tried = None, None, None
    for _ in range(ROUNDS):
        open_ = stars if tried is None else stars.join(tried, ["u", "v"], "left_anti")
        open_ = _labelled(_labelled(open_, components, "u", "cu"), components, "v", "cv").where("cu <> cv")
        likely = F.when(F.col("far") <= NEAR, F.struct("v", "u", "far"))
        best = open_.groupBy("cu").agg(F.min(F.struct("far", "v", "u")).alias("nearest"), F.min(likely).alias("smallest"))
        chosen = best.select(F.explode(F.array("nearest", F.struct("smallest.far", "smallest.v", "smallest.u"))).alias("e"))
        chosen = stored(chosen.where("e.u IS NOT NULL").select("e.u", "e.v").distinct(), "star-links")
        tried = chosen if tried is None else tried.union(chosen)
        found = _confirmed(chosen, signed, like, "confirmed-stars")
        links = found if links is None else links.union(found)
        components = stored(connected_components(links), "components")

    rest = _labelled(members.select("key", "row"), components, "row", "component")
    split = rest.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = stored(rest.join(split.select("key"), "key").select("key", "row", "component"), "split-keys")
    for _ in range(ROUNDS):  # what only left-out sets had in common counts no more
        rest = _linkable(rest, signed, like)
    rest = stored(rest.join(chunks, "row"), "open-rows")
    a, b = (rest.select("key", *[F.col(c).alias(f"{c}_{s}") for c in rest.columns if c != "key"]) for s in "ab")
    possible = (100 + like) * F.least("common_a", "common_b") >= like * (F.col("n_shingles_a") + F.col("n_shingles_b"))
    near = signature_distance("chunks_a", "chunks_b") <= FARTHEST
    once = meets_first("key", "chunks_a", "chunks_b")
    pairs = a.join(b, "key").where((F.col("component_a") < F.col("component_b")) & possible & near & once)
    pairs = pairs.select(F.col("row_a").alias("u"), F.col("row_b").alias("v"))
    links = links.union(_confirmed(stored(pairs, "other-pairs"), signed, like, "confirmed-pairs"))
    components = stored(connected_components(links), "components")

    placed = signed.select("row", "doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
    placed = placed.withColumn("first_row", F.coalesce("first_row", "row"))
    placed = stored(_labelled(placed, components, "first_row", "component"), "placed-documents")
    names = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(names, "component").select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def deduplicate_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=4)
