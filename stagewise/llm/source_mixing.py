"""A training mix: documents drawn from their sources by weight and dealt out to shards that all mix the sources alike.

:func:`plan_mix` sets each source's target and how often each document is taken: whole rounds over the source, then a
random part of it.  :func:`deal_to_shards` cuts what is taken into blocks and divides the sources' exact
block counts among the shards: a tree halves the shards again and again, and each half's share of every source is
a multivariate hypergeometric draw, as if all blocks were shuffled.  Each shard then takes the next blocks of every
source's random order, which no other shard has, and shuffles its documents locally.

All draws come from hashes and fixed seeds, so a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.llm.ordered_groups import in_ranges, running
from stagewise.llm.tables import stored

#: A source is taken so many times at most.
MAX_ROUNDS = 3
#: A document of more than this share of a partial round is large.
LARGE_PART = 1 / 16
BLOCK_WORDS = 16_384
SHARD_BLOCKS = 1_024
#: Sources that the splitting tree tells apart; more of them share a colour, within which blocks are shuffled.
COLOURS = 1_024


def source_key(source: Column) -> Column:
    """Text that sorts sources by code point with null last, and is never null."""
    return F.coalesce(F.concat(F.lit("0"), source), F.lit("1"))


def cycled_weights(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``(source, weight)``: the sources of ``docs``, null last, get the ``weights`` in turn."""
    sources = docs.select(source_key(F.col("source")).alias("key"), "source").distinct().withColumn("all", F.lit(""))
    sources = running(in_ranges(sources, "all", ["key"]), "all", ["key"], {"rank": F.lit(1)})
    turn = F.get(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("rank") - 1) % len(weights)).cast("int"))
    return sources.select("source", turn.alias("weight"))


def _with_targets(sources: DataFrame) -> DataFrame:
    """Add each source's ``target``: its share of all words by weight, at most ``MAX_ROUNDS`` times its size.

    What a full source can't take is shared among the others by weight, until none is above its limit.
    """
    limit, rate, full = F.col("source_size") * MAX_ROUNDS, 0.0, -1
    while True:
        over = F.lit(rate) * F.col("weight") > limit
        now = sources.agg(F.sum("source_size"), F.coalesce(F.sum(F.when(over, limit)), F.lit(0)), F.sum(F.when(~over, F.col("weight"))), F.count_if(over)).first()
        if now[3] == full or not now[2]:
            return sources.withColumn("target", F.least(F.lit(rate) * F.col("weight"), limit.cast("double")))
        rate, full = (now[0] - now[1]) / now[2], now[3]


def plan_mix(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """How often the mix takes each row of ``docs(doc_id, source, text)``, in ``times``.

    Words are runs of characters other than space and 0x09-0x0D; a null text has none.  ``weights`` gives every source,
    null included, its ``weight``.  ``target`` and ``source_size`` are the source's; ``(key, place)`` names the row, so rows with
    equal ids are drawn one by one.  The last, partial round takes documents in random order, but those that make up much of
    it last.  After those that fit, the one document that best fills the gap is taken too.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = stored(docs.select("doc_id", source_key(F.col("source")).alias("key"), size.alias("size")))
    sources = rows.groupBy("key").agg(F.sum("size").alias("source_size")).withColumn("all", F.lit(""))
    sources = running(in_ranges(sources, "all", ["key"]), "all", ["key"], {"rank": F.lit(1)}).drop("all", "part")
    sources = stored(sources.join(weights.select(source_key(F.col("source")).alias("key"), "weight"), "key"))
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = stored(_with_targets(sources).withColumn("rounds", rounds).withColumn("rest", F.col("target") - F.col("rounds") * F.col("source_size")))

    late = F.col("size") > F.col("rest") * LARGE_PART
    rows = rows.join(sources, "key").withColumns({"late": late, "draw": F.xxhash64(F.lit("order"), "doc_id")})
    order = ["late", "draw", "doc_id", "size"]
    rows = in_ranges(rows, "key", order)
    rows = stored(running(rows, "key", order, {"place": F.lit(1), "upto": F.col("size")}))
    fits = (F.col("rest") > 0) & (F.col("upto") <= F.col("rest"))
    gaps = stored(rows.groupBy("key").agg((F.first("rest") - F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0))).alias("gap")))
    misfit = F.abs(F.col("size") - F.col("gap"))
    fillers = rows.where(~fits).join(gaps, "key").where(misfit < F.col("gap"))
    fillers = fillers.groupBy("key").agg(F.min_by("place", F.struct(misfit, "place")).alias("place")).withColumn("filler", F.lit(1))
    extra = F.when(fits, 1).otherwise(F.coalesce("filler", F.lit(0)))
    return stored(rows.join(stored(fillers), ["key", "place"], "left").withColumn("times", (F.col("rounds") + extra).cast("int")).select(
        "doc_id", "key", "place", "size", "source_size", "target", "times", "rank", (F.col("upto") - F.col("size")).alias("begins")))


def split_quotas(blocks: np.ndarray, shards: int, first: int, last: int, seed: int = 7) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For shards ``first`` to ``last``: the number of the first block of each colour, and how many of them it gets.

    ``blocks`` counts all blocks of each colour.  Every node of the tree has its own seed, so tasks that
    walk different branches agree on what they share.
    """
    total = int(blocks.sum())

    def split(low: int, high: int, begins: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        if high <= first or low > last:
            return
        if high - low == 1:
            yield low, begins, counts
            return
        middle = (low + high) // 2
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(counts, total * middle // shards - total * low // shards, method="marginals")
        yield from split(low, middle, begins, left)
        yield from split(middle, high, begins + left, counts - left)

    yield from split(0, shards, np.zeros_like(blocks), blocks)


def deal_to_shards(plan: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """The mix itself: ``(shard, position, doc_id, key, place, round)``, one row each time a document is taken."""
    taken = plan.where("times > 0").withColumn("round", F.explode(F.sequence(F.lit(1), F.col("times"))))
    block = ["key", "round", "block"]
    taken = taken.withColumn("block", F.floor(F.col("begins") / block_words))
    blocks = taken.groupBy(*block).agg(F.first("rank").alias("rank"))
    blocks = blocks.select(*block, (F.col("rank") % COLOURS).cast("string").alias("colour"), F.xxhash64(F.lit("blocks"), *block).alias("draw"))
    order = ["draw", *block]
    blocks = stored(running(in_ranges(blocks, "colour", order), "colour", order, {"number": F.lit(1)}).select("colour", "number", *block))
    counts = dict(blocks.groupBy("colour").count().collect())  # a row for each of COLOURS at most
    colours, counts = list(counts), np.array(list(counts.values()), np.int64)
    shards = max(1, -(-int(counts.sum()) // shard_blocks))

    def quotas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) and len(counts):
                for shard, begins, sizes in split_quotas(counts, shards, batch["id"].min(), batch["id"].max()):
                    yield pd.DataFrame({"shard": shard, "colour": colours, "begins": begins, "size": sizes})

    dealt = plan.sparkSession.range(shards).mapInPandas(quotas, "shard long, colour string, begins long, size long").where("size > 0")
    dealt = dealt.select("shard", "colour", F.explode(F.expr("sequence(begins + 1, begins + size)")).alias("number"))
    dealt = blocks.join(dealt, ["colour", "number"]).select("shard", *block)
    mixed = taken.join(dealt, block).withColumn("draw", F.xxhash64(F.lit("shard"), "key", "place", "round"))
    position = F.expr("row_number() over (partition by shard order by draw, key, place, round)")
    return mixed.select("shard", position.alias("position"), "doc_id", "key", "place", "round")


def mixed_words(plan: DataFrame, mix: DataFrame) -> DataFrame:
    """Per document row, the words that the mix takes of it, repeats counted: ``(doc_id, size, source_size, target, taken)``."""
    times = mix.groupBy("key", "place").agg(F.count("*").alias("drawn"))
    return plan.join(times, ["key", "place"], "left").select(
        "doc_id", "size", "source_size", "target", (F.coalesce("drawn", F.lit(0)) * F.col("size")).alias("taken"))
