"""Running totals in groups of any size: a group that holds a third of all rows is spread over many tasks.

:func:`in_ranges` sorts the table into consecutive ranges, one a task.  :func:`running` totals each
range by itself and adds what the group's earlier ranges hold.  Only a range's first group can continue from an earlier
range, so there is one such addition for each range, few enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagewise.llm.tables import stored


def in_ranges(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with the number ``part`` of the range, by ``group`` (never null) and ``order``, that each lies in."""
    return stored(rows.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id()))


def running(rows: DataFrame, group: str, order: list[str], values: dict[str, Column], *,
            total=F.sum, add=Column.__add__, backwards: bool = False) -> DataFrame:
    """Add columns named as in ``values``: each value's ``total`` from the group's first row, or ``backwards`` from its last, to this one.

    ``rows`` come from :func:`in_ranges` with the same ``group`` and ``order``.  ``add`` joins two totals.
    """
    turn, outermost = (F.desc, F.max) if backwards else (F.asc, F.min)
    inside = Window.partitionBy("part", group).orderBy(*[turn(c) for c in order]).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy(turn("part")).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part", group).agg(*[total(v).alias(c) for c, v in values.items()])
    parts = parts.select("part", F.struct(group, *[total(c).over(earlier).alias(f"earlier_{c}") for c in values]).alias("continued"))
    continued = parts.groupBy("part").agg(outermost("continued").alias("continued")).select("part", "continued.*")  # a row for each range
    rows = rows.withColumns({c: total(v).over(inside) for c, v in values.items()}).join(F.broadcast(continued), ["part", group], "left")
    sums = {c: add(F.col(c), F.coalesce(f"earlier_{c}", F.lit(0))) for c in values}
    return rows.withColumns(sums).drop(*[f"earlier_{c}" for c in values])
