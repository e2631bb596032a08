"""Mixing sources to target weights.

The words of each source form one stream, cut into blocks of fixed length. The
mix is a set of output shards; how many blocks each source gives to each shard is
drawn from a multinomial distribution. A source's draws are numbered, and a
pseudorandom permutation of its block indexes says which block each number
takes, so that no block is drawn again before all others have been. Draws and
blocks then meet in a join on source and index.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.tables import read_table, stored, text_words, word_count

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 64
SHARD_BLOCKS = 8192
ORDER_BUCKETS = 1024
DRAWS = "source string, pass int, block long, shard int"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Words that the mix should take from each source.

    ``sizes`` has ``source, size`` per document. Sources in order of code point,
    null last, take the weights in turn. Together the targets make ``share`` of
    all words; a target ends at ``MOST_REPEATS`` times its source, and what lies
    above is shared out again by weight. That is a common rate per weight: sorted
    by limit per weight, the sources that end at their limit come first. Only
    the table of sources, one row each, is sorted.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    choices = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sources.withColumn("weight", F.element_at(choices, (turn % len(weights) + 1).cast("int")))
    weighed = weighed.withColumn("limit", F.col("source_size") * float(MOST_REPEATS))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rated = weighed.withColumn("_rate", left / open_weight)
    capped = F.col("limit") <= F.col("_rate") * F.col("weight")
    rate = F.max(F.when(~capped, F.col("_rate"))).over(everything)
    target = F.when(capped | rate.isNull(), F.col("limit")).otherwise(F.least("limit", rate * F.col("weight")))
    return rated.select("source", "source_size", target.alias("target"))


def permuted(index: np.ndarray, n: int, seed: int) -> np.ndarray:
    """A pseudorandom permutation of 0 to n-1 at ``index``: four Feistel rounds, repeated while outside the range."""
    half = np.uint64(max(1, (int(n - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for key in range(4):
            mixed = (right + np.uint64(seed * 4 + key + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(33)) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= np.uint64(n)]
    return out.astype(np.int64)


def draw_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Draw the blocks of one range of a source's draws."""
    for frame in frames:
        for row in frame.itertuples(index=False):
            draws = np.arange(row.first, row.last, dtype=np.int64)
            seed = zlib.crc32(repr(row.source).encode())
            for turn in np.unique(draws // row.blocks):
                own = draws[draws // row.blocks == turn]
                # Dealing one source's draws to shards independently gives multinomial counts per shard.
                shard = np.random.default_rng([seed, int(own[0])]).integers(0, row.shards, len(own))
                block = permuted(own % row.blocks, row.blocks, seed + int(turn))
                yield pd.DataFrame({"source": row.source, "pass": turn, "block": block, "shard": shard})


def mix(docs: DataFrame, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``docs`` (``doc_id, text, source``).

    Returns the documents (``doc_id, source, size, source_size, target``) and the
    pieces taken (``doc_id, pass, shard, block, first_word, n_words``): one row for
    each drawn block and document in it. A document is taken at most
    ``MOST_REPEATS`` times. Null and empty texts have no words and are never
    taken; documents without a source form a source of their own; rows that
    repeat an id count as parts of one document. Equal inputs give equal mixes.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    targets = stored(source_targets(sized), "source-targets")
    same = F.col("source").eqNullSafe(F.col("_source"))
    named = targets.withColumnRenamed("source", "_source")
    documents = sized.join(named, same).drop("_source")

    dealt = sized.where("size > 0").withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "size"), F.lit(ORDER_BUCKETS)))
    sums = dealt.groupBy("source", "_bucket").agg(F.sum("size").alias("_size"))
    upto = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col("source").alias("_source"), F.col("_bucket").alias("_of"),
        F.coalesce(F.sum("_size").over(upto), F.lit(0)).alias("_start"),
    )
    inside = Window.partitionBy("source", "_bucket").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("_before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.join(starts, same & (F.col("_bucket") == F.col("_of")))
    first = F.col("_start") + F.col("_before")
    pieces = placed.select("doc_id", "source", "size", first.alias("_first")).select(
        "*", F.explode(F.expr(f"sequence(_first div {block_words}, (_first + size - 1) div {block_words})")).alias("block")
    )
    from_word = F.greatest(F.col("block") * block_words, F.col("_first"))
    to_word = F.least((F.col("block") + 1) * block_words, F.col("_first") + F.col("size"))
    pieces = pieces.select(
        "doc_id", "source", "block", (from_word - F.col("_first")).alias("first_word"), (to_word - from_word).alias("n_words")
    )

    blocks = F.ceil(F.col("source_size") / block_words)
    draws = F.round(F.col("target") * blocks / F.col("source_size")).cast("long")
    plan = targets.where("source_size > 0").select("source", blocks.alias("blocks"), draws.alias("draws"))
    all_draws = F.sum("draws").over(Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    plan = plan.withColumn("shards", F.greatest(F.lit(1), F.ceil(all_draws / SHARD_BLOCKS)).cast("long"))
    ranges = plan.select("*", F.explode(F.expr(f"sequence(0, greatest(draws - 1, 0), {SHARD_BLOCKS * 16})")).alias("first"))
    ranges = ranges.withColumn("last", F.least(F.col("first") + SHARD_BLOCKS * 16, "draws")).repartition("source", "first")
    drawn = ranges.mapInPandas(draw_blocks, DRAWS).withColumnsRenamed({"source": "_source", "block": "_block"})
    taken = pieces.hint("merge").join(drawn, same & (F.col("block") == F.col("_block")))
    return documents, taken.select("doc_id", "pass", "shard", "block", "first_word", "n_words")


def mixed_texts(docs: DataFrame) -> DataFrame:
    """The mix as documents: one row for each document and pass over its source.

    A document taken whole keeps its text; of one taken in part, the words taken
    follow each other in order. All columns stay; ``n_chars`` is counted anew. A row
    without an id takes part under a hash of its text and source.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text", "source"))
    _, taken = mix(docs.select(key.alias("doc_id"), "text", "source"))
    runs = taken.groupBy(F.col("doc_id").alias("_id"), F.col("pass").alias("_pass")).agg(
        F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("_runs"), F.sum("n_words").alias("_taken")
    )
    runs = runs.drop("_pass")
    joined = docs.join(runs, key == F.col("_id")).withColumn("_words", text_words(F.col("text")))
    cut = F.transform("_runs", lambda r: F.slice("_words", r["first_word"].cast("int") + 1, r["n_words"].cast("int")))
    text = F.when(F.col("_taken") >= F.size("_words"), F.col("text")).otherwise(F.array_join(F.flatten(cut), " "))
    changed = {"text": text} | ({"n_chars": F.char_length(text).cast("long")} if "n_chars" in docs.columns else {})
    return joined.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns])


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document."""
    documents, taken = mix(read_table(spark, data_dir, "documents"))
    words = taken.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    joined = documents.join(words, "doc_id", "left")
    return joined.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
