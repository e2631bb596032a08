"""Token ids in grammar-compressed blocks.

Documents are tokenized in ascending order of id and written as a table of blocks.
Inside a block, frequent pairs of ids are replaced by new symbols again and again;
the block holds these rules, the shortened sequence and how many ids each rule
stands for, so that any range of ids is decoded without expanding the rest.

File format: a Parquet table with one row for each block. ``part`` and ``block``
give the order; ``before`` counts the ids of the part's earlier blocks. ``doc_ids`` (int64) and ``doc_sizes`` (uint32) list the documents.
``rules`` (pairs of uint32) holds the symbols that rule i, symbol ``base + i``,
stands for; ``spans`` (uint32) how many ids that makes; ``levels`` (uint32) how many
rules each pass added; ``symbols`` (uint32) the sequence. All are little-endian.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.config import checkpoint_dir
from tillstar.llm.tables import read_table, stored
from tillstar.llm.words import SPACE, Texts, span_hashes, text_steps

END_ID = 2
#: A pair becomes a rule if it occurs this often in a block.
LEAST_COUNT = 24
#: Text that one task encodes. Each starts without known pieces, so small parts encode the common ones again and again.
PART_BYTES = 64 << 20
BLOCK_BYTES = 4 << 20
#: A task that reads blocks back holds those of a file at once.
BLOCKS_IN_FILE = 4
#: Pieces that a task remembers; beyond, it keeps those of its last texts.
KNOWN_PIECES = 4_000_000
ENCODED_AT_ONCE = 4_096
COLUMNS = ("doc_ids", "doc_sizes", "rules", "spans", "levels", "symbols")
BLOCKS = "part int, block int, before long, base long, n_ids long, " + ", ".join(f"{c} binary" for c in COLUMNS)

#: Bytes after which a space may belong to a longer run of white space: ASCII controls and lead bytes of wide spaces.
_unsafe = SPACE.copy()
_unsafe[[0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]] = True
_letter = np.zeros(256, bool)
_letter[[*range(65, 91), *range(97, 123)]] = True
#: Signs that end a word; the bar is left out, as it stands inside special tokens.
_sign = np.zeros(256, bool)
_sign[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "|"]] = True


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces.

    A byte-level tokenizer never joins ids across a space that a word follows, nor
    from a letter to a sign, so a text's ids are those of its pieces in turn.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.base = self.tokenizer.get_vocab_size(with_added_tokens=True)
        # Known pieces by hash, where each one's ids begin in ``ids``, and how many it has.
        self.names, self.begins, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in turn, and how many each has."""
        data, offsets = texts.data, texts.offsets
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        starts = np.zeros(len(data) + 1, bool)
        starts[:-1] = data == 32
        starts[:-2] &= ~_unsafe[data[1:]]
        starts[max(len(data) - 1, 0) :] = False
        starts[1:-1] |= _letter[data[:-1]] & _sign[data[1:]]
        starts[(offsets[1:-1] - 1)[data[offsets[1:-1] - 1] == 32]] = False  # a text's last space
        starts[offsets[:-1]] = True
        starts = np.flatnonzero(starts[: len(data)])
        ends = np.append(starts[1:], len(data))
        piece, names = pd.factorize(span_hashes(data, starts, ends))
        first = np.flatnonzero(np.r_[True, piece[1:] > np.maximum.accumulate(piece)[:-1]])
        order = np.argsort(names)  # sorted names are found faster
        names, first, piece = names[order], first[order], np.argsort(order)[piece]
        if len(self.names) + len(names) > KNOWN_PIECES:
            self._keep(names)
        new = np.flatnonzero(~self._find(names)[0])
        if len(new):
            strings = [data[a:b].tobytes().decode() for a, b in zip(starts[first[new]], ends[first[new]])]
            sizes, ids = [], []
            # The tokenizer's results are far larger than the ids, so few are held at a time.
            for i in range(0, len(strings), ENCODED_AT_ONCE):
                made = [e.ids for e in self.tokenizer.encode_batch_fast(strings[i : i + ENCODED_AT_ONCE], add_special_tokens=False)]
                sizes.append(np.fromiter(map(len, made), np.int64, len(made)))
                ids.append(np.fromiter(chain.from_iterable(made), np.uint32))
            self._add(names[new], np.concatenate(sizes), np.concatenate(ids))
        _, place = self._find(names)
        from_, sizes, flat = self.begins[place][piece], self.sizes[place][piece], self.ids
        upto = np.concatenate([[0], np.cumsum(sizes)])
        out = flat[np.arange(upto[-1]) + np.repeat(from_ - upto[:-1], sizes)]
        return out, np.diff(upto[np.searchsorted(starts, offsets)])

    def _find(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which pieces are known, and their places among the known ones."""
        if not len(self.names):
            return np.zeros(len(names), bool), np.zeros(len(names), np.int64)
        place = np.minimum(np.searchsorted(self.names, names), len(self.names) - 1)
        return self.names[place] == names, place

    def _add(self, names: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Remember pieces, given in order of their names."""
        begins = np.cumsum(sizes) - sizes + len(self.ids)
        at = np.searchsorted(self.names, names)
        self.names, self.begins, self.sizes = (
            np.insert(old, at, new) for old, new in ((self.names, names), (self.begins, begins), (self.sizes, sizes))
        )
        self.ids = np.concatenate([self.ids, ids])

    def _keep(self, names: np.ndarray) -> None:
        """Forget all pieces but ``names``."""
        known, place = self._find(names)
        place = place[known]
        begins, sizes, ids = self.begins[place], self.sizes[place], self.ids
        upto = np.cumsum(sizes)
        kept = ids[np.arange(sizes.sum()) + np.repeat(begins - upto + sizes, sizes)]
        self.names, self.begins, self.sizes, self.ids = self.names[:0], self.begins[:0], self.sizes[:0], ids[:0]
        self._add(names[known], sizes, kept)


def compress(ids: np.ndarray, base: int) -> dict:
    """Replace frequent pairs by new symbols from ``base`` on, until none is left."""
    symbols, rules, spans, levels = ids.astype(np.int64), [], np.zeros(0, np.int64), []
    at = np.arange(max(0, len(symbols) - 1))
    while len(at) >= LEAST_COUNT:
        pairs = symbols[at] << 32 | symbols[at + 1]
        slot = (pairs * 0x9E3779B97F4A7C1 >> 20) & 0xFFFFF
        maybe = np.flatnonzero(np.bincount(slot, minlength=1 << 20)[slot] >= LEAST_COUNT)
        which, kinds = pd.factorize(pairs[maybe])
        keep = np.bincount(which, minlength=len(kinds)) >= LEAST_COUNT
        if not keep.any():
            break
        frequent = at[maybe[keep[which]]]
        often, which = frequent, (np.cumsum(keep) - 1)[which[keep[which]]]
        # Of places that follow each other directly, every second one is replaced.
        new = np.r_[True, np.diff(often) > 1]
        run = often - often[np.flatnonzero(new)][np.cumsum(new) - 1]
        often, which = often[run % 2 == 0], which[run % 2 == 0]
        first = base + len(spans)
        symbols[often] = first + which
        # Only pairs with a new symbol, and frequent ones left over, can be frequent next time.
        open_ = np.zeros(len(symbols), bool)
        open_[frequent] = open_[often - 1] = True
        open_[-1] = False
        stay = np.ones(len(symbols), bool)
        stay[often + 1] = False
        symbols, at = symbols[stay], np.flatnonzero(open_[stay])
        at = at[at < len(symbols) - 1]
        made = np.stack([kinds[keep] >> 32, kinds[keep] & 0xFFFFFFFF], 1)
        sizes = np.where(made >= base, np.append(spans, 1)[np.clip(made - base, 0, len(spans))], 1).sum(1)
        rules.append(made)
        spans = np.append(spans, sizes)
        levels.append(len(made))
    made = np.concatenate(rules) if rules else np.zeros((0, 2), np.int64)
    parts = {"rules": made, "spans": spans, "levels": np.array(levels), "symbols": symbols}
    return {"base": base, "n_ids": len(ids)} | {k: v.astype(np.uint32).tobytes() for k, v in parts.items()}


def expand(block: dict, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block; only symbols that reach into the range are expanded."""
    read = {k: np.frombuffer(block[k], np.uint32).astype(np.int64) for k in ("rules", "spans", "levels", "symbols")}
    base, rules, symbols = block["base"], read["rules"].reshape(-1, 2), read["symbols"]
    stop = block["n_ids"] if stop is None else stop
    skip = 0
    if start > 0 or stop < block["n_ids"]:
        sizes = np.ones(len(symbols), np.int64)
        sizes[symbols >= base] = read["spans"][symbols[symbols >= base] - base]
        ends = np.cumsum(sizes)
        a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        skip, symbols = int(start - (ends[a - 1] if a else 0)), symbols[a:b]
    for first in (base + np.cumsum(read["levels"]) - read["levels"])[::-1]:
        made = symbols >= first
        out = np.repeat(symbols, made + 1)
        at = np.flatnonzero(made)
        at = at + np.arange(len(at))
        pair = rules[symbols[made] - base]
        out[at], out[at + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols[skip : skip + stop - start].astype(np.uint32)


def _encoder(path: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, block, before, part = PieceEncoder(path), 0, 0, TaskContext.get().partitionId()
        for batch in batches:
            names = batch.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False)
            for texts in text_steps(batch.column("text"), BLOCK_BYTES):
                ids, sizes = encoder.encode(texts)
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                own = names[texts.row : texts.row + len(sizes)]
                row = {"part": part, "block": block, "before": before, "doc_ids": own.tobytes(), "doc_sizes": (sizes + 1).astype(np.uint32).tobytes()}
                row |= compress(ids, max(encoder.base, end_id + 1))
                block, before = block + 1, before + len(ids)
                yield pa.RecordBatch.from_pylist([row], SCHEMA)

    return run


SCHEMA = pa.schema(
    [("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("base", pa.int64()), ("n_ids", pa.int64())]
    + [(c, pa.binary()) for c in COLUMNS]
)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Tokenize ``docs`` (``doc_id, text``) and write the blocks to the folder ``path``.

    ``tokenizer`` is the file of a byte-level tokenizer, found under that path on
    every executor. ``end_id`` follows each document. Null and empty texts are the
    end id alone. Documents are in ascending order of id, those without one first
    (as id -1); rows that repeat an id are each written. No rows make no blocks.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = docs.repartitionByRange(int(size // PART_BYTES + 1), "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_encoder(tokenizer, end_id), BLOCKS).write.option("maxRecordsPerFile", BLOCKS_IN_FILE).parquet(path)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, sizes = expand(row), np.frombuffer(row["doc_sizes"], np.uint32).astype(np.int64)
            ends = np.cumsum(sizes)
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends - sizes, ends)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.frombuffer(row["doc_ids"], np.int64)),
                    pa.array(ends - sizes + row["start"]),
                    pa.array(sizes),
                    pa.array(sums, pa.int64()),
                ],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written blocks: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before. It adds up over the parts, one
    row each; their table is stored, so that its size decides how the blocks meet it.
    """
    blocks = spark.read.parquet(path)
    parts = blocks.groupBy(F.col("part").alias("_part")).agg(F.sum("n_ids").alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_from")), "token-parts")
    placed = blocks.join(parts, F.col("part") == F.col("_part")).withColumn("start", F.col("_from") + F.col("before"))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return placed.select(*blocks.columns, "start").mapInArrow(_decode, schema)


def tokenize_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` as token blocks to a new folder in the shared folder and list what the files hold.

    The tokenizer file defaults to ``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    write_tokens(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_documents(spark, path)


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token blocks, read back."""
    return tokenize_documents(read_table(spark, data_dir, "documents"))
