"""Removing passages that an earlier document already has, found by fixed-block anchors.

Blocks of 7 words that follow each other without overlap are the anchors of a
document. Any repeated run of 13 words holds one whole anchor, wherever it lies, so
probing the anchors with every run of 7 words finds all repeats. Only the runs of
13 words around such hits are then compared across documents, and neighbouring
repeats join to the longest ones.

Hashes travel in packs, one for each step of texts and range of hashes. A passage
that many documents share is settled inside a step as far as it can be, and one
copy stands for the step in the shuffle, so no range grows with the passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.tables import read_table, stored
from tillstar.llm.words import mixed, runs_of, text_steps, within_texts, word_hashes

WINDOW = 13
ANCHOR = (WINDOW + 1) // 2
STEP_BYTES = 6 << 20
#: Bytes of text whose hashes one range holds, about.
RANGE_BYTES = 16 << 20
PACK = "range int, doc_ids binary, counts binary, keys binary, marks binary"
HITS = "doc_id long, keys binary"


def _packs(part: np.ndarray, keys: np.ndarray, ids: np.ndarray, marks: np.ndarray) -> list[dict]:
    """Pack entries by ``part`` and document, one row for each part."""
    order = np.lexsort((ids, part))
    part, ids, keys, marks = part[order], ids[order], keys[order], marks[order]
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(part) else []
    rows = []
    for a, b in zip(cuts, cuts[1:]):
        doc, counts = np.unique(ids[a:b], return_counts=True)
        rows.append(
            {
                "range": int(part[a]), "doc_ids": doc.tobytes(), "counts": counts.astype(np.uint32).tobytes(),
                "keys": keys[a:b].tobytes(), "marks": np.packbits(marks[a:b]).tobytes(),
            }
        )
    return rows


def _range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    return ((keys >> np.uint64(40)) * np.uint64(ranges) >> np.uint64(24)).astype(np.int64)


def _settled(keys: np.ndarray, ids: np.ndarray, ranges: int) -> list[dict]:
    """Pack entries that need no comparison by range of their document; negative ranges mark them."""
    return _packs(-1 - _range_of(mixed(ids.astype(np.uint64)), ranges), keys, ids, np.ones(len(keys), bool))


def _entries(table: pa.Table, key_type: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, document ids and marks of all packs in ``table``."""
    keys, ids, marks = [], [], []
    for row in table.select(["doc_ids", "counts", "keys", "marks"]).to_pylist():
        own = np.frombuffer(row["keys"], key_type)
        keys.append(own)
        ids.append(np.repeat(np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["counts"], np.uint32)))
        marks.append(np.unpackbits(np.frombuffer(row["marks"], np.uint8), count=len(own)).astype(bool))
    return np.concatenate(keys), np.concatenate(ids), np.concatenate(marks)


def _gather(key_type: type) -> Callable[[pa.Table], pa.Table]:
    """Bring the hashes found for each document together."""

    def run(table: pa.Table) -> pa.Table:
        keys, ids, _ = _entries(table, key_type)
        order = np.argsort(ids, kind="stable")
        keys, ids = keys[order], ids[order]
        cuts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1], True])
        own = pa.array([keys[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
        return pa.table({"doc_id": pa.array(ids[cuts[:-1]], pa.int64()), "keys": own})

    return run


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First entry of each group of equal sorted keys, and the group of each entry."""
    new = np.r_[True, keys[1:] != keys[:-1]] if len(keys) else np.zeros(0, bool)
    return np.flatnonzero(new), np.cumsum(new) - 1


def _shared(keys: np.ndarray, ids: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sort entries by key; which of them share their key with another document and an anchor."""
    order = np.lexsort((ids, keys))
    keys, ids, anchors = keys[order], ids[order], anchors[order]
    first, group = _groups(keys)
    last = np.r_[first[1:], len(keys)] - 1
    shared = (ids[first] != ids[last]) & np.logical_or.reduceat(anchors, first) if len(first) else np.zeros(0, bool)
    return keys, ids, anchors, shared[group]


def _probe(ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pack every run of anchor length, marked where it is an anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for texts in text_steps(batch.column("text"), STEP_BYTES):
                hashes, first = word_hashes(texts)
                start, text = within_texts(first, ANCHOR)
                if not len(start):
                    continue
                anchors = (start - first[text]) % ANCHOR == 0
                keys, ids, anchors, shared = _shared(runs_of(hashes, ANCHOR)[start], names[texts.row + text], anchors)
                # Of what is settled here, the first anchor tells the other steps.
                told = np.flatnonzero(shared & anchors)
                told = told[np.r_[True, keys[told][1:] != keys[told][:-1]]] if len(told) else told
                send = ~shared
                send[told] = True
                # Four bytes and the range tell hashes apart well enough to look closer.
                short = keys.astype(np.uint32)
                rows = _packs(_range_of(keys[send], ranges), short[send], ids[send], anchors[send])
                rows += _settled(short[shared], ids[shared], ranges)
                yield from pa.Table.from_pylist(rows, _schema()).to_batches()

    return run


def _schema() -> pa.Schema:
    return pa.schema([("range", pa.int32())] + [(n, pa.binary()) for n in ("doc_ids", "counts", "keys", "marks")])


def _meet(ranges: int, key_type: type, judge: Callable[..., tuple[np.ndarray, ...]]) -> Callable[[pa.Table], pa.Table]:
    """Compare the entries of one range and pack those found, by range of their document."""

    def run(table: pa.Table) -> pa.Table:
        if table["range"][0].as_py() < 0:
            return table
        keys, ids, marks = _entries(table, key_type)
        keys, ids, found = judge(keys, ids, marks)
        return pa.Table.from_pylist(_settled(keys[found], ids[found], ranges), _schema())

    return run


def _shared_entries(keys: np.ndarray, ids: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, ...]:
    keys, ids, _, shared = _shared(keys, ids, anchors)
    return keys, ids, shared


def _later_entries(keys: np.ndarray, ids: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, ...]:
    return _later(keys, ids)[:3]


def _later(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sort entries by key and document; which of them a smaller document has too, and the first of each key."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first, group = _groups(keys)
    return keys, ids, ids > ids[first][group], first


def _marked(keys: np.ndarray, first: np.ndarray, found: pa.BinaryArray, row: int, kind: type) -> np.ndarray:
    """Which runs have a hash among those found for their text; ``first`` says where each text's runs begin."""
    marked = np.zeros(len(keys), bool)
    for i in range(len(first) - 1):
        own = found[row + i].as_py()
        if own and first[i + 1] > first[i]:
            marked[first[i] : first[i + 1]] = np.isin(keys[first[i] : first[i + 1]], np.frombuffer(own, kind))
    return marked


def _windows(ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pack every window that holds a hit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for texts in text_steps(batch.column("text"), STEP_BYTES):
                hashes, first = word_hashes(texts)
                start, text = within_texts(first, ANCHOR)
                begins = np.searchsorted(text, np.arange(len(first)))
                short = runs_of(hashes, ANCHOR)[start].astype(np.uint32)
                hit = np.zeros(len(hashes) + 1, np.int64)
                hit[start + 1] = _marked(short, begins, batch.column("found"), texts.row, np.uint32)
                hits = np.cumsum(hit)
                start, text = within_texts(first, WINDOW)
                held = hits[start + WINDOW - ANCHOR + 1] > hits[start]
                start, text = start[held], text[held]
                if not len(start):
                    continue
                keys, ids, later, one = _later(runs_of(hashes, WINDOW)[start], names[texts.row + text])
                rows = _packs(_range_of(keys[one], ranges), keys[one], ids[one], later[one])
                rows += _settled(keys[later], ids[later], ranges)
                yield from pa.Table.from_pylist(rows, _schema()).to_batches()

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept = [], [], []
        for texts in text_steps(batch.column("text"), STEP_BYTES):
            hashes, first = word_hashes(texts)
            start, text = within_texts(first, WINDOW)
            begins = np.searchsorted(text, np.arange(len(first)))
            repeated = start[_marked(runs_of(hashes, WINDOW)[start], begins, batch.column("found"), texts.row, np.uint64)]
            edge = np.zeros(len(hashes) + 1, np.int32)
            np.add.at(edge, repeated, 1)
            np.add.at(edge, repeated + WINDOW, -1)
            stays = np.cumsum(edge)[:-1] == 0
            for i in range(len(first) - 1):
                own = stays[first[i] : first[i + 1]]
                words = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().split()
                counts.append(len(words))
                removed.append(len(own) - int(own.sum()))
                kept.append(b" ".join(compress(words, own.tolist()) if removed[-1] else words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_text"],
        )


def _found(packs: DataFrame, meet: Callable[[pa.Table], pa.Table], key_type: type, name: str) -> DataFrame:
    """What ``meet`` finds in each range, gathered to one row for each document."""
    rows = stored(packs.groupBy("range").applyInArrow(meet, PACK), name)
    found = rows.groupBy("range").applyInArrow(_gather(key_type), HITS)
    return found.select(F.col("doc_id").alias("_id"), F.col("keys").alias("found"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove each word in a run of 13 that a document with a smaller id has too.

    ``docs`` has ``doc_id, text``. Returns ``doc_id, n_words, n_removed, kept_text``:
    the kept words, joined by one space. Null and empty texts have no words. Texts
    under 13 words, and rows without an id, stay whole. Rows that repeat an id
    count as one document and never shorten each other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = size // RANGE_BYTES + 1
    named = docs.where("doc_id IS NOT NULL")
    near = _found(named.mapInArrow(_probe(ranges), PACK), _meet(ranges, np.uint32, _shared_entries), np.uint32, "anchor-hits")
    close = named.join(near, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "found")
    windows = close.mapInArrow(_windows(ranges), PACK)
    repeats = _found(windows, _meet(ranges, np.uint64, _later_entries), np.uint64, "repeated-windows")
    joined = docs.join(repeats, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "found")
    return joined.mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages removed from all documents; the kept words are given by their digest."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))
