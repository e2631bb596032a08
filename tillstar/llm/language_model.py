"""Scoring texts with a hidden Markov language model.

Every frequent word is a symbol of its own; all the rest, unknown words included,
share one more symbol. A hidden Markov model over these symbols is trained by
Baum-Welch steps whose expected counts are summed by word across partitions, and the
scaled forward recursion gives the exact likelihood of a whole text. A rare word's
share of its symbol completes the probability.

Only words above a fixed part of all words are sent to every task, so their number
has a bound; counts of all other words are looked up in a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.tables import held_out_ids, read_table, stored
from tillstar.llm.words import text_steps, word_hashes

#: Words with at least this part of all words are known to every task, as symbols of their own: 200,000 at most.
FREQUENT = 5e-6
STATES = 6
STEPS = 6
SEGMENT = 64
SEGMENTS = 4096
END, RARE, OWN_FROM = 0, 1, 2


class Vocabulary(NamedTuple):
    """Counts of the training words, and the frequent ones by ascending hash."""

    tokens: int
    types: int
    ends: int
    rare_tokens: int
    unknown: float  # part of the rare symbol that unknown words have
    words: np.ndarray
    counts: np.ndarray


class Model(NamedTuple):
    """Start, transition and emission probabilities; the last emission row stands for padding."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_steps(batch.column("text"), 8 << 20):
            words, counts = np.unique(word_hashes(texts, lower=True)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])


def read_vocabulary(counts: DataFrame, ends: int) -> Vocabulary:
    """Vocabulary of word counts (``word, n``) and the number of texts, each with one end."""
    total, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens = total + ends
    frequent = counts.where(F.col("n") >= max(2.0, tokens * FREQUENT)).toPandas().sort_values("word")
    words, n = frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)
    rare = int(total - n.sum())
    once = counts.where("n = 1").count()
    unknown = (once + 1) / (rare + once + 2)
    return Vocabulary(tokens, types + (ends > 0), ends, rare, unknown, words, n)


def _read(vocabulary: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn texts into symbols, sum up what the frequent words add, and list the other words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary
        row = TaskContext.get().partitionId() << 40
        logs = np.append(np.log10(v.counts + 0.5), 0.0)
        symbols, known = np.append(np.arange(len(v.words)) + OWN_FROM, RARE).astype(np.uint32), np.append(v.words, 0)
        for batch in batches:
            for texts in text_steps(batch.column("text")):
                words, first = word_hashes(texts, lower=True)
                words, n = words.view(np.int64), len(first) - 1
                at = np.searchsorted(v.words, words)
                at[known[at] != words] = len(v.words)
                rare = at == len(v.words)
                sums = np.concatenate([[0], np.cumsum(logs[at])])[first]
                met = np.concatenate([[0], np.cumsum(rare)])[first]
                coded = np.insert(symbols[at], first[1:], END)
                ends = first + np.arange(n + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row + np.arange(n)),
                        batch.column("doc_id").slice(texts.row, n),
                        batch.column("held_out").slice(texts.row, n),
                        pa.array(np.diff(first) + 1),
                        pa.array(np.diff(first) - np.diff(met)),
                        pa.array(np.diff(sums) + np.log10(v.ends + 0.5)),
                        pa.array([coded[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(met.astype(np.int32)), pa.array(words[rare])),
                    ],
                    names=["row", "doc_id", "held_out", "n_tokens", "n_frequent", "logs", "symbols", "rare"],
                )
                row += n

    return run


READ = (
    "row long, doc_id long, held_out boolean, n_tokens long, n_frequent long, logs double,"
    " symbols binary, rare array<long>"
)


def first_model(size: int, states: int = STATES) -> Model:
    """A model to start from: nearly even, with a little noise that lets the states part."""
    noise = np.random.default_rng(11)
    emits = noise.uniform(0.5, 1.5, (size, states))
    moves = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    return Model(np.full(states, 1 / states), moves, np.vstack([emits / emits.sum(0), np.ones(states)]))


def expected_counts(model: Model, symbols: np.ndarray) -> np.ndarray:
    """Expected starts, moves and emissions over segments (columns of ``symbols``), one column for each state."""
    start, moves, emits = model
    pad, (length, width), k = len(emits) - 1, symbols.shape, len(start)
    alpha, scale = np.empty((length, width, k)), np.empty((length, width, 1))
    now = start * emits[symbols[0]]
    for t in range(length):
        if t:
            now = (alpha[t - 1] @ moves) * emits[symbols[t]]
        scale[t] = now.sum(1, keepdims=True)
        alpha[t] = now / scale[t]
    turns, beta = np.zeros((k, k)), np.ones((width, k))
    for t in range(length - 1, 0, -1):
        later = emits[symbols[t]] * beta / scale[t]
        turns += alpha[t - 1].T @ (later * (symbols[t] != pad)[:, None])
        alpha[t] *= beta
        beta = later @ moves.T
    alpha[0] *= beta
    flat = symbols.ravel()
    sums = [np.bincount(flat, alpha[:, :, i].ravel(), len(emits))[:pad] for i in range(k)]
    return np.vstack([alpha[0].sum(0), turns * moves, np.stack(sums, 1)])


def _expect(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Expected counts of a partition. Long texts are cut to segments, each with a start of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pad, sums, waiting = len(model.emits) - 1, 0, []
        for batch in batches:
            for text in batch.column("symbols").to_pylist():
                own = np.frombuffer(text, np.uint32)
                cut = np.full(-(-len(own) // SEGMENT) * SEGMENT, pad, np.int64)
                cut[: len(own)] = own
                waiting.append(cut.reshape(-1, SEGMENT))
                if sum(map(len, waiting[-64:])) >= SEGMENTS or len(waiting) >= SEGMENTS // 4:
                    segments, waiting = np.concatenate(waiting), []
                    for i in range(0, len(segments), SEGMENTS):
                        sums = sums + expected_counts(model, segments[i : i + SEGMENTS].T)
        if waiting:
            sums = sums + expected_counts(model, np.concatenate(waiting).T)
        if not np.isscalar(sums):
            met = np.flatnonzero(sums.any(1))
            columns = [pa.array(met), *(pa.array(n) for n in sums[met].T)]
            yield pa.RecordBatch.from_arrays(columns, names=["row", *(f"s{i}" for i in range(len(model.start)))])

    return run


def train(texts: DataFrame, size: int, steps: int = STEPS) -> Model:
    """Baum-Welch steps over texts coded as ``symbols``; counts are summed in Spark, word by word."""
    model = first_model(size)
    k = len(model.start)
    states = [f"s{i}" for i in range(k)]
    for _ in range(steps):
        rows = texts.select("symbols").mapInArrow(_expect(model), ", ".join(["row long", *(f"{c} double" for c in states)]))
        found = rows.groupBy("row").agg(*[F.sum(c).alias(c) for c in states]).toPandas()
        sums = np.zeros((1 + k + size, k))
        sums[found["row"].to_numpy(np.int64)] = found[states].to_numpy(float)
        start, moves, emits = sums[0] + 1, sums[1 : k + 1] + 1, sums[k + 1 :] + 0.01
        emits = np.vstack([emits / emits.sum(0), np.ones(k)])
        model = Model(start / start.sum(), moves / moves.sum(1, keepdims=True), emits)
    return model


def log_likelihoods(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Log10 likelihood of each symbol sequence, by the scaled forward recursion over all of them at once."""
    order = np.argsort([-len(t) for t in texts], kind="stable")
    sizes = np.array([len(texts[i]) for i in order])
    flat = np.concatenate([texts[i] for i in order]).astype(np.int64)
    begins, out = np.cumsum(sizes) - sizes, np.zeros(len(texts))
    now, active = None, len(texts)
    for t in range(sizes[0] if len(sizes) else 0):
        while sizes[active - 1] <= t:
            active -= 1
        emitted = model.emits[flat[begins[:active] + t]]
        now = (now[:active] @ model.moves if t else model.start) * emitted
        scale = now.sum(1)
        now = now / scale[:, None]
        out[:active] += np.log10(scale)
    back = np.empty(len(texts))
    back[order] = out
    return back


def _score(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = log_likelihoods(model, [np.frombuffer(s, np.uint32) for s in batch.column("symbols").to_pylist()])
            columns = [c for n, c in zip(batch.schema.names, batch.columns) if n != "symbols"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found)], names=[*SCORED.split(" ")[::2][:-1], "likelihood"])

    return run


SCORED = "row long, doc_id long, held_out boolean, n_tokens long, n_frequent long, logs double, likelihood double"


def score_texts(docs: DataFrame) -> DataFrame:
    """Score ``docs`` (``doc_id, text, held_out``), learning from those that are not held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    ``score`` is the log10 probability of the whole text and its end;
    ``base_score`` is that of single words with half a count added. Null and empty
    texts are an end alone. Without training texts all words are unknown.
    """
    training = docs.where(~F.col("held_out"))
    counts = training.select("text").mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stored(counts, "word-counts")
    v = read_vocabulary(counts, training.count())
    texts = stored(docs.select("doc_id", "held_out", "text").mapInArrow(_read(v), READ), "coded-texts")
    model = train(texts.where(~F.col("held_out")), OWN_FROM + len(v.words))
    scored = texts.drop("rare").mapInArrow(_score(model), SCORED)

    rare = texts.select("row", F.explode("rare").alias("word")).join(counts.hint("shuffle_hash"), "word", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    share = F.when(n > 0, F.log10(n * ((1 - v.unknown) / max(v.rare_tokens, 1)))).otherwise(float(np.log10(v.unknown)))
    sums = rare.groupBy("row").agg(
        F.sum((n > 0).cast("long")).alias("_known"), F.sum(F.log10(n + 0.5)).alias("_logs"), F.sum(share).alias("_shares")
    )
    joined = scored.join(sums, "row", "left").fillna(0, ["_known", "_logs", "_shares"])
    every = float(np.log10(v.tokens + 0.5 * (v.types + 1)))
    return joined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_frequent") + F.col("_known") + int(v.ends > 0)).alias("n_known"),
        F.lit(v.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("_logs") - F.col("n_tokens") * every).alias("base_score"),
        (F.col("likelihood") + F.col("_shares")).alias("score"),
    )


def score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", held_out_ids(1).alias("held_out")))
