"""A quality classifier: logistic regression over hashed word n-grams.

The features are the words of a text, their shapes (which kinds of characters
occur in a word, and its last one) and runs of two and three shapes, hashed to a
fixed number of weights. The weights come from follow-the-regularised-leader
updates, one labelled text at a time; a score is the sparse dot product of a
text's features with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillstar.llm.tables import held_out_ids, read_table
from tillstar.llm.words import Texts, mixed, runs_of, span_hashes, text_steps, within_texts, word_spans

WEIGHTS = 1 << 18
#: Most labelled texts that the fit uses, those with the smallest hash of their id.
FIT_TEXTS = 6000
EPOCHS = 8
THRESHOLD = 0.3
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.02, 0.0

KINDS = np.full(256, 5, np.uint8)
KINDS[97:123] = 0
KINDS[128:] = 0
KINDS[65:91] = 1
KINDS[48:58] = 2
KINDS[[9, 10, 11, 12, 13, 32]] = 3
KINDS[[33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63]] = 4


def word_shapes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word's shape: the kinds of characters in it and its last byte, if that is no letter."""
    kinds = KINDS[data]
    shape = np.zeros(len(starts), np.uint64)
    for kind in (0, 1, 2, 4, 5):
        sums = np.concatenate([[0], np.cumsum(kinds == kind, dtype=np.int32)])
        shape |= (sums[ends] > sums[starts]).astype(np.uint64) << np.uint64(kind)
    last = data[ends - 1] if len(ends) else np.zeros(0, np.uint8)
    return mixed((shape << np.uint64(8) | np.where(KINDS[last] > 1, last, 0).astype(np.uint64)) + np.uint64(1))


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of the texts, and where each text's features start.

    A feature's value grows with the logarithm of its count; each text's values
    have length one. Feature 0 is in every text, so an empty text has a score.
    """
    starts, ends, first = word_spans(texts)
    words, shapes = span_hashes(texts.data, starts, ends, lower=True), word_shapes(texts.data, starts, ends)
    n = len(first) - 1
    owner = np.repeat(np.arange(n), np.diff(first))
    keys, owners = [np.zeros(n, np.int64), words % (WEIGHTS - 1) + 1, shapes % (WEIGHTS - 1) + 1], [np.arange(n), owner, owner]
    for size in (2, 3):
        start, text = within_texts(first, size)
        keys.append(runs_of(shapes, size)[start] % (WEIGHTS - 1) + 1)
        owners.append(text)
    pairs = np.concatenate(owners).astype(np.int64) * WEIGHTS + np.concatenate([k.astype(np.int64) for k in keys])
    pairs, counts = np.unique(pairs, return_counts=True)
    owner, key, value = pairs // WEIGHTS, pairs % WEIGHTS, 1 + np.log(counts)
    begin = np.searchsorted(owner, np.arange(n + 1))
    length = np.sqrt(np.add.reduceat(value * value, begin[:-1])) if n else value
    return key, value / length[owner], begin


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_steps(batch.column("text")):
            key, value, begin = features(texts)
            n = len(begin) - 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("label").slice(texts.row, n),
                    pa.array([key[a:b].astype(np.uint32).tobytes() for a, b in zip(begin, begin[1:])], pa.binary()),
                    pa.array([value[a:b].astype(np.float32).tobytes() for a, b in zip(begin, begin[1:])], pa.binary()),
                ],
                names=["label", "keys", "values"],
            )


def follow_leader(rows: list[tuple[int, np.ndarray, np.ndarray]], epochs: int = EPOCHS) -> np.ndarray:
    """Weights after follow-the-regularised-leader updates on ``(label, keys, values)`` rows, in random order."""
    z, n, w = np.zeros(WEIGHTS), np.zeros(WEIGHTS), np.zeros(WEIGHTS)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            label, key, value = rows[i]
            slack = np.maximum(np.abs(z[key]) - L1, 0)
            w[key] = -np.sign(z[key]) * slack / ((BETA + np.sqrt(n[key])) / ALPHA + L2)
            slope = (1 / (1 + np.exp(-np.dot(w[key], value))) - label) * value
            z[key] += slope - (np.sqrt(n[key] + slope * slope) - np.sqrt(n[key])) / ALPHA * w[key]
            n[key] += slope * slope
    return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)


def fit(labelled: DataFrame, most: int = FIT_TEXTS) -> np.ndarray:
    """Fit the weights on ``labelled`` (``doc_id, text, label`` with label 0 or 1).

    Uses ``most`` texts at most, chosen by a hash of the id; other rows, and rows
    without a label, don't count. Without any labelled row all weights are zero
    and every score is one half.
    """
    sample = labelled.where("label in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(most)
    rows = sample.select("label", "text").mapInArrow(_feature_rows, "label int, keys binary, values binary").collect()
    rows = [(r["label"], np.frombuffer(r["keys"], np.uint32), np.frombuffer(r["values"], np.float32)) for r in rows]
    return follow_leader(rows)


def with_scores(docs: DataFrame, weights: np.ndarray, name: str = "score") -> DataFrame:
    """``docs`` with the classifier's score of ``text`` as a last column, which replaces one of that name.

    Null texts score as empty ones. Each row is scored by itself, repeated ones too.
    """
    docs = docs.drop(name)
    weights, text_at = weights.astype(np.float32), docs.columns.index("text")
    schema = StructType([*docs.schema, StructField(name, DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(batch.num_rows)
            for texts in text_steps(batch.column(text_at)):
                key, value, begin = features(texts)
                sums = np.add.reduceat(weights[key] * value, begin[:-1])
                out[texts.row : texts.row + len(sums)] = 1 / (1 + np.exp(-sums))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out)], names=[*batch.schema.names, name])

    return docs.mapInArrow(score, schema)


def fit_corpus(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit on the labelled documents that are not held out."""
    marks = labels.where(~held_out_ids(0)).select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("label"))
    marks = marks.where("label in (0, 1)").orderBy(F.xxhash64("_id"), "_id").limit(FIT_TEXTS)
    joined = docs.join(marks, F.col("doc_id") == F.col("_id"))
    return fit(joined.select("doc_id", "text", "label"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; labels of a fifth of the documents are never learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = with_scores(docs, fit_corpus(docs, read_table(spark, data_dir, "labels")))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select("doc_id", held_out_ids(0).alias("held_out"), "score", predicted.alias("predicted"))
