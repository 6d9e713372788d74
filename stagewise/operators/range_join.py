"""Equality-plus-range join: points to every interval on the same key that contains them.

Spark has no range-join strategy, so a plain ``key = key AND t BETWEEN lo AND
hi`` join compares every interval of a machine with every reading of it, and
one busy machine turns into one enormous task.  Here time is cut into bins and
the bin becomes part of the equi-join key:

* every interval is exploded into the bins it overlaps and every point gets its
  single bin, so a pair can meet in exactly one bin (no de-duplication), and the
  BETWEEN residual keeps the exact, inclusive semantics;
* bins spread a hot machine over many join keys; AQE's skew-join splitting
  handles a bin that is still too large;
* intervals are assigned to *levels* of coarser bins (each level ``max_bins``
  times wider than the one below) so that no interval explodes into more than
  ``max_bins`` rows, whatever its length; a bad clock or a reused serial cannot
  blow the plan up;
* the rare coarse-level intervals are listed by bin and broadcast, so that the points are read once for all levels; if
  they are too many for that, they meet the points in a salted join of their own;
* points can be de-duplicated inside the join's own shuffle: whole-row copies
  share key and bin, so they land in the same partition and the de-duplication
  needs no extra exchange.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.functions.timecols import MICROS_PER_SECOND, epoch_micros


@dataclass(frozen=True)
class BinPlan:
    """Bin layout of the range join.

    ``width_seconds`` should be near the typical interval length; finer bins
    waste fewer comparisons, coarser bins explode intervals into fewer rows.
    """

    width_seconds: float = 60.0
    max_bins: int = 64
    levels: int = 5
    salt_buckets: int = 32
    broadcast_rows: int = 200_000  # coarse-level intervals, counted once per bin, that may be broadcast

    def width_us(self, level: int) -> int:
        return int(self.width_seconds * MICROS_PER_SECOND) * (self.max_bins ** level)


DEFAULT_BIN_PLAN = BinPlan()


def _bin(us: Column, width_us: int) -> Column:
    return F.floor(us / F.lit(width_us)).cast("long")


def _level(start_us: Column, end_us: Column, plan: BinPlan) -> Column:
    """Lowest level at which the interval spans at most ``max_bins`` bins."""
    top = plan.levels - 1
    expr = F.lit(top)
    for level in reversed(range(top)):
        width = plan.width_us(level)
        span = _bin(end_us, width) - _bin(start_us, width) + 1
        expr = F.when(span <= plan.max_bins, F.lit(level)).otherwise(expr)
    return expr


def _width_for(level: Column, plan: BinPlan) -> Column:
    expr = F.lit(plan.width_us(plan.levels - 1))
    for lvl in reversed(range(plan.levels - 1)):
        expr = F.when(level == lvl, F.lit(plan.width_us(lvl))).otherwise(expr)
    return expr.cast("long")


def prepare_intervals(intervals: DataFrame, key: str, start: str, end: str,
                      plan: BinPlan = DEFAULT_BIN_PLAN) -> DataFrame:
    """Joinable intervals with their level: key present and ``start <= end``.

    Inverted intervals and NULL keys can match nothing, so they are removed
    before any exchange.
    """
    return (
        intervals.where(
            F.col(key).isNotNull() & F.col(start).isNotNull() & F.col(end).isNotNull()
            & (F.col(start) <= F.col(end))
        )
        .withColumn("__s", epoch_micros(F.col(start)))
        .withColumn("__e", epoch_micros(F.col(end)))
        .withColumn("__lvl", _level(F.col("__s"), F.col("__e"), plan))
    )


def _explode_bins(prepared: DataFrame, plan: BinPlan) -> DataFrame:
    width = _width_for(F.col("__lvl"), plan)
    first = F.floor(F.col("__s") / width).cast("long")
    last = F.floor(F.col("__e") / width).cast("long")
    return prepared.withColumn("__bin", F.explode(F.sequence(first, last)))


def level_profile(prepared: DataFrame, plan: BinPlan = DEFAULT_BIN_PLAN) -> dict[int, int]:
    """Exploded row count per level (one small action; at most ``plan.levels`` rows)."""
    width = _width_for(F.col("__lvl"), plan)
    span = F.floor(F.col("__e") / width) - F.floor(F.col("__s") / width) + 1
    rows = prepared.groupBy("__lvl").agg(F.sum(span).alias("n")).collect()
    return {int(r["__lvl"]): int(r["n"]) for r in rows}


def prepare_points(points: DataFrame, key: str, time: str, plan: BinPlan = DEFAULT_BIN_PLAN,
                   dedupe_on: tuple[str, ...] | None = None, partitions: int | None = None) -> DataFrame:
    """Joinable points with their finest bin, optionally de-duplicated in place.

    With ``dedupe_on`` the points are hash-partitioned on (key, bin) -- the fine
    join's own distribution -- and copies are dropped within each partition.  ``partitions`` sets
    their number; by default it follows from the session's settings, whatever the number of points.
    """
    # Every filter a join on (key, bin) could infer is stated here, so the fine
    # and coarse joins see one identical point subtree and share its exchange.
    out = (
        points.where(F.col(key).isNotNull() & F.col(time).isNotNull())
        .withColumn("__t", epoch_micros(F.col(time)))
        .withColumn("__bin", _bin(F.col("__t"), plan.width_us(0)))
        .where(F.col("__t").isNotNull() & F.col("__bin").isNotNull())
    )
    if dedupe_on:
        by = [F.col(key), F.col("__bin")]
        out = (out.repartition(partitions, *by) if partitions else out.repartition(*by)).dropDuplicates([key, "__bin", *dedupe_on])
    return out


def _join_listed(intervals: DataFrame, points: DataFrame, interval_key: str, point_key: str, plan: BinPlan,
                 coarse_levels: list[int]) -> DataFrame:
    """The range join in one pass over the points.

    Each point takes the lists of intervals that touch its bin, one list per level, and keeps those that contain it.
    """
    interval = F.struct(*[c for c in intervals.columns if c not in ("__lvl", "__bin")])
    found = points
    for level in [0, *coarse_levels]:
        lists = _explode_bins(intervals.where(F.col("__lvl") == level), plan).groupBy(
            F.col(interval_key).alias(f"__key{level}"), F.col("__bin").alias(f"__bin{level}")).agg(
            F.collect_list(interval).alias(f"__list{level}"))
        on = (F.col(point_key) == F.col(f"__key{level}")) & (
            (F.col("__bin") if level == 0 else _bin(F.col("__t"), plan.width_us(level))) == F.col(f"__bin{level}"))
        found = found.join(F.broadcast(lists) if level else lists, on, "left")
    near = F.concat(*[F.coalesce(f"__list{level}", F.array()) for level in [0, *coarse_levels]])
    return found.select(*points.columns, F.inline(near)).where(F.col("__t").between(F.col("__s"), F.col("__e")))


def range_join(prepared_intervals: DataFrame, prepared_points: DataFrame, *,
               interval_key: str, point_key: str, plan: BinPlan = DEFAULT_BIN_PLAN,
               profile: dict[int, int] | None = None,
               salt_on: tuple[str, ...] | None = None) -> DataFrame:
    """Inner join of points to every containing interval (bounds inclusive).

    Returns the interval columns followed by the point columns, without the
    helper columns.  ``profile`` (from :func:`level_profile`) tells which coarse
    levels are present and how large they are; it is computed when omitted.
    """
    if profile is None:
        profile = level_profile(prepared_intervals, plan)
    iv_cols = [c for c in prepared_intervals.columns if not c.startswith("__")]
    pt_cols = [c for c in prepared_points.columns if not c.startswith("__")]
    clash = set(iv_cols) & set(pt_cols)
    if clash:
        raise ValueError(f"interval and point columns overlap: {sorted(clash)}")

    iv = prepared_intervals.alias("iv")
    pt = prepared_points.alias("pt")
    inside = (F.col("pt.__t") >= F.col("iv.__s")) & (F.col("pt.__t") <= F.col("iv.__e"))
    out_cols = [F.col(f"iv.{c}") for c in iv_cols] + [F.col(f"pt.{c}") for c in pt_cols]

    coarse_levels = sorted(level for level, rows in profile.items() if level > 0 and rows > 0)
    if coarse_levels and sum(profile[level] for level in coarse_levels) <= plan.broadcast_rows:
        return _join_listed(prepared_intervals, prepared_points, interval_key, point_key, plan, coarse_levels).select(
            *iv_cols, *pt_cols)

    fine = _explode_bins(prepared_intervals.where(F.col("__lvl") == 0), plan).alias("iv")
    result = pt.join(
        fine,
        (F.col(f"pt.{point_key}") == F.col(f"iv.{interval_key}"))
        & (F.col("pt.__bin") == F.col("iv.__bin"))
        & inside,
        "inner",
    ).select(*out_cols)

    if coarse_levels:
        coarse = _explode_bins(prepared_intervals.where(F.col("__lvl") > 0), plan)
        lb = F.explode(F.array(*[
            F.struct(F.lit(level).alias("lvl"), _bin(F.col("__t"), plan.width_us(level)).alias("bin"))
            for level in coarse_levels
        ]))
        pts = prepared_points.withColumn("__lb", lb).select(
            "*", F.col("__lb.lvl").alias("__clvl"), F.col("__lb.bin").alias("__cbin")
        )
        on = (
            (F.col(f"pt.{point_key}") == F.col(f"iv.{interval_key}"))
            & (F.col("pt.__clvl") == F.col("iv.__lvl"))
            & (F.col("pt.__cbin") == F.col("iv.__bin"))
            & inside
        )
        # Salt the points so that one coarse bin of a busy machine is split over many
        # tasks, and copy each long interval once per salt value.  Adaptive execution
        # turns this into a broadcast where the intervals are measured small.
        salt_cols = [F.col(c) for c in (salt_on or ("__t",))]
        pts = pts.withColumn("__salt", F.pmod(F.xxhash64(*salt_cols), F.lit(plan.salt_buckets)))
        coarse = coarse.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(plan.salt_buckets - 1))))
        joined = pts.alias("pt").join(coarse.alias("iv"), on & (F.col("pt.__salt") == F.col("iv.__salt")), "inner")
        result = result.unionByName(joined.select(*out_cols))
    return result
