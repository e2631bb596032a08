"""Grouping spelling variants: words that differ by one letter, found by blocked Gram matrices.

Each word is a row of letter counts. One inserted, deleted or replaced letter moves
that row by a squared distance of at most two, and squared distances of whole blocks
of words come from one matrix product. Blocks hold words of equal length that also
agree in how many of their letters fall into each of a few classes. A near word
is then in the same block or in one that a single letter leads to, so a block
meets only these. Pairs at most two apart are checked letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.tables import ascii_lower, stored

#: A word: a run of letters of the Latin-1 alphabet.
RUN = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_COUNT = 3
#: A variant's form occurs at least this many times as often.
MORE_OFTEN = 2
#: Letter classes that deal words to tasks, and a multiple of them for the blocks inside a task.
TASK_CLASSES, BLOCK_CLASSES = 3, 9
#: Counts of letters are folded into this many columns, which never moves near words apart.
COLUMNS = 32
#: Words on either side of one task, and cells of one matrix product.
TILE_WORDS = 100_000
CELLS = 1 << 22

_steps = np.random.default_rng(13).integers(1, 1 << 62, BLOCK_CLASSES)


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """How often each word occurs in the column ``text``: ``word, n``. Null and empty texts have no words."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("word"))
    runs = runs.groupBy("word").agg(F.count("*").alias("n"))
    words = runs.groupBy(ascii_lower(F.col("word")).alias("word")).agg(F.sum("n").alias("n"))
    return words.where((F.char_length("word") >= least_letters) & (F.col("n") >= least_count))


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in turn, and the length of each."""
    words = words.to_pylist()
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8), np.fromiter(map(len, words), np.int64, len(words))


def _counts(codes: np.ndarray, lengths: np.ndarray, columns: int) -> np.ndarray:
    """For each word, how many letters fall into each of ``columns`` classes."""
    row = np.repeat(np.arange(len(lengths)), lengths)
    return np.bincount(row * columns + codes % columns, minlength=len(lengths) * columns).reshape(-1, columns)


HOME, OWN_GUEST, GUEST = 0, 1, 2
DEALT = "block long, side int, word string, n long"


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send each word to its own block, and as a guest to the blocks that one letter leads to.

    A longer word visits the shorter; of two words of equal length in different
    blocks, one visits the other. The key of a block is a sum of its class counts,
    each times a random number, so that a letter more or less adds the same to any key.
    """
    steps = _steps[:TASK_CLASSES]
    for batch in batches:
        if not batch.num_rows:
            continue
        counts = _counts(*_letters(batch.column("word")), TASK_CLASSES)
        own = counts @ steps
        visits = [(np.arange(len(own)), HOME, own), (np.arange(len(own)), OWN_GUEST, own)]
        for i in range(TASK_CLASSES):
            rows = np.flatnonzero(counts[:, i])
            visits.append((rows, GUEST, own[rows] - steps[i]))
            visits += [(rows, GUEST, own[rows] - steps[i] + steps[j]) for j in range(i)]
        for rows, side, block in visits:
            dealt = batch.take(pa.array(rows))
            arrays = [pa.array(block), pa.array(np.full(len(rows), side, np.int32)), dealt.column("word"), dealt.column("n")]
            yield pa.RecordBatch.from_arrays(arrays, names=["block", "side", "word", "n"])


def _one_edit(a: np.ndarray, b: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether rows of ``a`` and ``b``, padded with zeros, differ by one letter; where ``longer``, ``b`` has one more."""
    same = a == b
    ahead = np.logical_and.accumulate(same, 1).sum(1)
    moved = np.ones_like(same)
    moved[:, :-1] = a[:, :-1] == b[:, 1:]
    behind = np.logical_and.accumulate(moved[:, ::-1], 1).sum(1)
    return np.where(longer, ahead + behind >= a.shape[1], (~same).sum(1) == 1)


class _Side:
    """The words of one side of a task, in blocks by the key of their finer letter classes."""

    def __init__(self, rows: pa.Table, width: int, half: int):
        codes, lengths = _letters(rows.column("word"))
        keys = _counts(codes, lengths, BLOCK_CLASSES) @ _steps
        order = np.argsort(keys, kind="stable")
        self.rows, self.keys, self.lengths = rows.take(pa.array(order)), keys[order], lengths[order]
        padded = np.zeros((len(lengths), width), np.uint8)
        padded[np.arange(width) < lengths[:, None]] = codes
        self.codes = padded[order]
        exact = np.float32 if width < 2048 else np.float64
        self.counts = _counts(codes, lengths, COLUMNS)[order].astype(exact)
        self.squares = (self.counts**2).sum(1)
        factors = np.random.default_rng(half).integers(1, 1 << 62, half)
        last = self.lengths[:, None] - half + np.arange(half)
        self.first_half = self.codes[:, :half] @ factors
        self.last_half = np.take_along_axis(self.codes, last, 1) @ factors


def _close(home: _Side, guest: _Side) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows whose letter counts are at most two apart, by products of adjacent blocks."""
    moves = _steps[:, None] - _steps
    leads = np.concatenate([[0], _steps, moves[~np.eye(BLOCK_CLASSES, dtype=bool)]])
    keys, begins = np.unique(home.keys, return_index=True)
    ends = np.append(begins[1:], len(home.keys))
    lows, highs = (np.searchsorted(guest.keys, keys[:, None] + leads, side) for side in ("left", "right"))
    for begin, end, low, high in zip(begins, ends, lows, highs):
        met = np.concatenate([np.arange(a, b) for a, b in zip(low, high) if a < b] or [np.zeros(0, np.int64)])
        step = max(1, CELLS // max(1, len(met)))
        for at in range(begin, end if len(met) else begin, step):
            part = slice(at, min(end, at + step))
            far = home.squares[part, None] + guest.squares[met] - 2 * home.counts[part] @ guest.counts[met].T
            a, b = np.nonzero(far <= 2)
            a, b = a + at, met[b]
            # One edit leaves the first or the last half of a word as it is.
            keep = (home.first_half[a] == guest.first_half[b]) | (home.last_half[a] == guest.last_half[b])
            yield a[keep], b[keep]


PAIRS = "word string, n long, near string, near_n long"


def _meet(table: pa.Table) -> pa.Table:
    """All pairs of near words of one task, each both ways."""
    side = table.column("side").to_numpy()
    home, guest = (table.filter(pa.array(x)) for x in (side == HOME, side != HOME))
    none = table.select(["word", "n"]).slice(0, 0)
    found = [pa.Table.from_arrays([*none.columns, *none.columns], names=["word", "n", "near", "near_n"])]
    if home.num_rows and guest.num_rows:
        width, half = pc.max(pc.utf8_length(table.column("word"))).as_py(), pc.min(pc.utf8_length(home.column("word"))).as_py() // 2
        home, guest = _Side(home, width, half), _Side(guest, width, half)
        own = guest.rows.column("side").to_numpy() == OWN_GUEST
        for a, b in _close(home, guest):
            more = guest.lengths[b] - home.lengths[a]
            keep = _one_edit(home.codes[a], guest.codes[b], more == 1) & ((more == 0) | (more == 1))
            a, b = a[keep], b[keep]
            apart = np.argmax(home.codes[a] != guest.codes[b], 1)
            once = ~own[b] | (home.codes[a, apart] < guest.codes[b, apart])
            if once.any():
                ends = [side.rows.take(pa.array(x[once])).select(["word", "n"]).columns for side, x in ((home, a), (guest, b))]
                for one, other in (ends, ends[::-1]):
                    found.append(pa.Table.from_arrays([*one, *other], names=found[0].column_names))
    return pa.concat_tables(found)


def near_words(words: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """All pairs of ``words`` (``word, n``) one letter apart, each both ways: ``word, n, near, near_n``.

    The words of a large block are dealt to several tasks on either side, so
    that no task holds more than about ``tile_words`` of each.
    """
    dealt = stored(words.mapInArrow(_deal, DEALT), "dealt-words")
    tiles = F.ceil(F.count("*") / tile_words)
    of_side = dealt.groupBy(F.col("block").alias("_block"), (F.col("side") == HOME).alias("_home")).agg(tiles.alias("tiles"))
    sides = of_side.groupBy("_block").agg(
        F.max(F.when(F.col("_home"), F.col("tiles"))).alias("homes"), F.max(F.when(~F.col("_home"), F.col("tiles"))).alias("guests")
    )
    large = sides.where("homes > 1 OR guests > 1")
    dealt = dealt.join(large, F.col("block") == F.col("_block"), "left")
    homes, guests = (F.coalesce(c, F.lit(1)) for c in ("homes", "guests"))
    at_home = F.col("side") == HOME
    own_tile = F.pmod(F.xxhash64("word"), F.when(at_home, homes).otherwise(guests))
    other_tile = F.explode(F.sequence(F.lit(0).cast("long"), F.when(at_home, guests).otherwise(homes) - 1))
    placed = dealt.select("block", "side", "word", "n", own_tile.alias("own"), other_tile.alias("other"))
    tile = F.when(at_home, F.struct("own", "other")).otherwise(F.struct(F.col("other").alias("own"), F.col("own").alias("other")))
    return placed.select("block", tile.alias("tile"), "side", "word", "n").groupBy("block", "tile").applyInArrow(_meet, PAIRS)


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``forms`` (``word, form``) to the last: ``word, root``. Each turn doubles the steps taken."""
    ends = forms.select("word", F.col("form").alias("root"))
    while True:
        ends = stored(ends, "word-roots")
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        joined = ends.join(further, "root", "left")
        if joined.where("_next IS NOT NULL").isEmpty():
            return ends
        ends = joined.select("word", F.coalesce("_next", "root").alias("root"))


def spelling_variants(
    docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, more_often: int = MORE_OFTEN
) -> DataFrame:
    """Group the words of ``docs`` (``text``) with the spelling they most likely stand for.

    A word is a run of letters with A to Z in lower case, of ``least_letters`` letters
    and ``least_count`` occurrences or more. Its form is the most frequent word one
    letter away (of equally frequent ones, the first in code-point order), if that
    occurs ``more_often`` times as often. Returns ``word, form, root, n, n_near,
    form_n``: ``root`` follows forms to the last and is the word itself if it has
    none; ``n_near`` counts the words one letter away. Null and empty texts add no
    words, repeated rows count each time, other columns play no part, and no words
    give no rows.
    """
    words = stored(word_counts(docs, least_letters, least_count), "words")
    pairs = near_words(words)
    near = pairs.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best")
    )
    known = words.join(near, "word", "left")
    often = -F.col("best.n") >= more_often * F.col("n")
    known = stored(
        known.select(
            "word",
            F.when(often, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(often, -F.col("best.n")).alias("form_n"),
        ),
        "near-words",
    )
    roots = _last_forms(known.where("form IS NOT NULL").select("word", "form"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
