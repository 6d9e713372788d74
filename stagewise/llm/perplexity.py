"""Text quality by the perplexity of an interpolated modified Kneser-Ney model of trusted text.

The model predicts each byte from the ``ORDER - 1`` bytes before it.  Spark counts the n-grams of all trusted texts and
derives the model from the counts by grouping and joining, so it may grow with the corpus.  The
logarithm of a probability is a sum of one weight for each n-gram and context that the model knows.  Texts are therefore
joined with one bounded shard of the weights after another, and the shards' sums add up to a text's likelihood.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.llm.batches import map_texts, text_bytes
from stagewise.llm.tables import stored

ORDER = 5
#: Weights that a task holds at a time, about: 12 bytes each.
SHARD_WEIGHTS = 1 << 22
#: A text is judged as if it went on for so many bytes in its language's typical way, which steadies short texts.
PRIOR_BYTES = 200
#: Thresholds: this quantile of a language's trusted texts, raised by the margin (in nats a byte).
QUANTILE = 0.99
MARGIN = 0.05
#: Thresholds come from all trusted texts, each scored by a model of the other folds: a model knows its own texts too well.
FOLDS = 2
_TEXT_BITS = 24
_GRAM_BITS = 8 * ORDER


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams of some texts and how often each occurs; the text of each occurrence, in that order; text sizes.

    Each text is led in by line ends.  An n-gram is a number with the last byte lowest.
    """
    data, cuts = text_bytes(column)
    text = np.repeat(np.arange(len(column)), np.diff(cuts))
    at = np.arange(len(data)) + (ORDER - 1) * (text + 1)
    padded = np.full(len(data) + (ORDER - 1) * (len(column) + 1), 10, np.uint64)
    padded[at] = data
    codes = text.astype(np.uint64)
    for back in range(ORDER):
        codes |= padded[at - back] << np.uint64(_TEXT_BITS + 8 * back)
    codes.sort()
    grams = (codes >> np.uint64(_TEXT_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(grams, prepend=-1))
    return grams[first], np.diff(first, append=len(grams)), (codes & np.uint64((1 << _TEXT_BITS) - 1)).astype(np.int64), np.diff(cuts)


def count_grams(texts: DataFrame) -> DataFrame:
    """``(gram, n)`` over all rows of ``texts(text)``."""

    def build(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([pa.array(x) for x in _grams(batch.column("text"))[:2]], ["gram", "n"])

    return map_texts(texts.select("text"), build, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _added(counts: list[DataFrame]) -> DataFrame:
    """The counts of several sets of texts as those of all their texts."""
    return reduce(DataFrame.union, counts).groupBy("gram").agg(F.sum("n").alias("n")) if len(counts) > 1 else counts[0]


def _last(size: int) -> Column:
    return F.col("gram").bitwiseAND(F.lit((1 << 8 * size) - 1))


def _discounts(level: DataFrame) -> Column:
    """What is taken from a count of one, two, and three or more, by Chen and Goodman's estimates."""
    seen = {r["n"]: r["count"] for r in level.where("n <= 4").groupBy("n").count().collect()}
    ones, twos, threes, fours = (seen.get(n, 0) or 1 for n in (1, 2, 3, 4))
    share = ones / (ones + 2 * twos)
    one, two, more = (min(max(n - (n + 1) * share * b / a, 0.1), n - 0.05) for n, a, b in ((1, ones, twos), (2, twos, threes), (3, threes, fours)))
    return F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)


def kneser_ney(counts: DataFrame) -> DataFrame:
    """The model of ``counts(gram, n)`` as ``(key, weight)``.

    Lower orders count in how many ways an n-gram continues to the left.  Each order gives what it takes from its counts to the
    next lower one.  A context's weight is the logarithm of the share given away; an n-gram's is how much likelier it is than
    that share of the lower order's probability makes it.  The keys are those of :func:`weight_keys`.
    """
    levels = [stored(counts)]
    for size in range(ORDER - 1, 0, -1):
        levels.append(stored(levels[-1].groupBy(_last(size).alias("gram")).agg(F.count("*").alias("n"))))
    weights, lower = None, None
    for size, level in enumerate(reversed(levels), 1):
        level = level.select("gram", "n", F.shiftright("gram", 8).alias("context"), _last(size - 1).alias("rest"), _discounts(level).alias("taken"))
        contexts = stored(level.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("taken") / F.sum("n")).alias("given")))
        level = level.join(contexts, "context")
        level = level.join(lower, "rest") if lower is not None else level.withColumn("below", F.lit(1 / 256))
        spread = F.col("given") * F.col("below")
        level = stored(level.select("gram", ((F.col("n") - F.col("taken")) / F.col("total") + spread).alias("chance"), spread.alias("spread")))
        lower = level.select(F.col("gram").alias("rest"), F.col("chance").alias("below"))
        own = level.select((F.col("gram") + (2 * size << _GRAM_BITS)).alias("key"), F.log(F.col("chance") / F.col("spread")).cast("float").alias("weight"))
        own = own.union(contexts.select(F.col("context") + (2 * size + 1 << _GRAM_BITS), F.log("given").cast("float")))
        weights = own if weights is None else weights.union(own)
    return weights


def weight_keys(grams: np.ndarray) -> list[np.ndarray]:
    """The keys whose weights, as far as the model has them, add up to each n-gram's log-probability times 256."""
    ends = [(grams & (1 << 8 * size) - 1) + (2 * size << _GRAM_BITS) for size in range(1, ORDER + 1)]
    return ends + [(grams >> 8 & (1 << 8 * size - 8) - 1) + (2 * size + 1 << _GRAM_BITS) for size in range(1, ORDER + 1)]


def _shard_sums(docs: DataFrame, shard: pa.Table) -> DataFrame:
    """``docs`` with each text's size and the sum of its weights in ``shard`` in place of the text."""
    shard = shard.sort_by("key")
    shared = docs.sparkSession.sparkContext.broadcast((shard["key"].to_numpy(), shard["weight"].to_numpy()))  # about SHARD_WEIGHTS rows

    def build(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, weights = shared.value
        grams, counts, text, sizes = _grams(batch.column("text"))
        sums = np.zeros(len(grams))
        for wanted in weight_keys(grams) if len(keys) else []:
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            sums += np.where(keys[at] == wanted, weights[at], 0)
        found = np.bincount(text, np.repeat(sums, counts), minlength=len(batch)).astype(np.float64)
        return pa.record_batch([*(batch.column(x) for x in ("doc_id", "lang", "mark")), pa.array(sizes), pa.array(found)], ["doc_id", "lang", "mark", "size", "weight"])

    return map_texts(docs, build, "doc_id long, lang string, mark long, size long, weight double")


def text_losses(docs: DataFrame, weights: DataFrame, shard_weights: int = SHARD_WEIGHTS) -> DataFrame:
    """``(doc_id, lang, size, loss)`` per row of ``docs(doc_id, lang, text)``: the whole text's bytes and negative log-likelihood in nats."""
    docs = docs.select("doc_id", "lang", F.xxhash64("doc_id", "text").alias("mark"), "text")
    shards = max(1, ceil(weights.count() / shard_weights))
    own = F.pmod(F.xxhash64("key"), F.lit(shards))
    parts = [stored(_shard_sums(docs, weights.where(own == k).toArrow())) for k in range(shards)]
    sums = parts[0].select("mark", "size", "weight")
    for part in parts[1:]:
        sums = sums.union(part.select("mark", "size", "weight"))
    sums = sums.groupBy("mark", "size").agg((F.avg("weight") * shards).alias("weight"))  # repeated rows have equal sums
    return parts[0].drop("weight").join(sums, ["mark", "size"]).select("doc_id", "lang", "size", (F.col("size") * log(256) - F.col("weight")).alias("loss"))


def judge_perplexity(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE, margin: float = MARGIN) -> DataFrame:
    """``(doc_id, lang, perplexity, threshold, kept)`` per row of ``docs(doc_id, text, lang)``; perplexities are per byte.

    Trusted texts are those that ``labels(doc_id, quality)`` call good.  The model counts all of them.  They also set the
    thresholds, scored by models that haven't counted them.  A null language, or one without such texts, takes the threshold of all of them together; without any,
    everything is kept.  A null or empty text has its language's typical perplexity.
    """
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["lang"].alias("lang"), docs["text"].alias("text"))
    trusted = labels.where("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    # the trusted ids grow with the corpus, so small and large inputs alike take the join that needs no broadcast
    counted = stored(docs.where("text is not null").join(trusted.hint("merge"), "doc_id", "left_semi"))
    folds = [counted.where(F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)) == k) for k in range(FOLDS)]
    counts = [stored(count_grams(fold)) for fold in folds]
    losses = stored(text_losses(docs, kneser_ney(_added(counts))))
    own = [text_losses(fold, kneser_ney(_added(counts[:k] + counts[k + 1:]))) for k, fold in enumerate(folds)]
    good = stored(reduce(DataFrame.union, own).where("size > 0"))
    typical = F.sum("loss") / F.sum("size")
    overall = good.agg(typical.alias("typical")).first()["typical"] or 0.0
    means = stored(good.where("lang is not null").groupBy("lang").agg(typical.alias("typical")))
    prior = F.coalesce("typical", F.lit(overall))
    steady = ((F.col("loss") + PRIOR_BYTES * prior) / (F.col("size") + PRIOR_BYTES)).alias("steady")
    tail = F.percentile_approx("steady", quantile, 10_000).alias("tail")
    good = good.join(F.broadcast(means), "lang", "left").select("lang", steady)
    limits = stored(means.join(good.groupBy("lang").agg(tail), "lang"))
    limit = F.coalesce("tail", F.lit(good.agg(tail).first()["tail"] or float("inf"))) + margin
    judged = losses.join(F.broadcast(limits), "lang", "left")
    return judged.select("doc_id", "lang", F.exp(steady).alias("perplexity"), F.exp(limit).alias("threshold"), (steady <= limit).alias("kept"))
