"""The binned range join returns exactly the pairs of a brute-force containment test."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stagewise.operators.range_join import (
    BinPlan,
    level_profile,
    prepare_intervals,
    prepare_points,
    range_join,
)
from stagewise.operators.stages import STAGE_1
from stagewise.plans import telemetry
from stagewise.plans.telemetry import Telemetry

BASE = dt.datetime(2026, 3, 10, 0, 0, 0)

keys = st.sampled_from(["m1", "m2", None])
# offsets in milliseconds over about a day, so some intervals span many bins
offsets = st.integers(min_value=0, max_value=86_400_000)
intervals_st = st.lists(st.tuples(keys, offsets, st.integers(-5_000, 40_000_000)), max_size=12)
points_st = st.lists(st.tuples(keys, offsets), max_size=40)
plans = st.builds(BinPlan, width_seconds=st.sampled_from([1.0, 10.0, 60.0]),
                  max_bins=st.sampled_from([2, 4, 16]), levels=st.sampled_from([2, 3, 5]),
                  salt_buckets=st.sampled_from([1, 3]))


def _t(ms: int) -> dt.datetime:
    return BASE + dt.timedelta(milliseconds=ms)


def brute_force(intervals, points):
    out = []
    for i, (ikey, start, length) in enumerate(intervals):
        end = start + length
        for j, (pkey, t) in enumerate(points):
            if ikey is not None and ikey == pkey and start <= t <= end:
                out.append((i, j))
    return sorted(out)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(intervals=intervals_st, points=points_st, plan=plans)
def test_binned_join_equals_brute_force(spark, intervals, points, plan):
    iv = spark.createDataFrame(
        [(i, k, _t(s), _t(s + n)) for i, (k, s, n) in enumerate(intervals)],
        "iid INT, ikey STRING, lo TIMESTAMP_NTZ, hi TIMESTAMP_NTZ",
    )
    pt = spark.createDataFrame(
        [(j, k, _t(t)) for j, (k, t) in enumerate(points)], "pid INT, pkey STRING, t TIMESTAMP_NTZ"
    )
    prepared = prepare_intervals(iv, "ikey", "lo", "hi", plan)
    profile = level_profile(prepared, plan)
    joined = range_join(prepared, prepare_points(pt, "pkey", "t", plan), interval_key="ikey",
                        point_key="pkey", plan=plan, profile=profile, salt_on=("pid",))
    got = sorted((r.iid, r.pid) for r in joined.select("iid", "pid").collect())
    assert got == brute_force(intervals, points)


def test_copies_removed_inside_join_shuffle(spark):
    iv = spark.createDataFrame([(1, "m1", _t(0), _t(10_000))],
                               "iid INT, ikey STRING, lo TIMESTAMP_NTZ, hi TIMESTAMP_NTZ")
    pt = spark.createDataFrame([(7, "m1", _t(5_000)), (7, "m1", _t(5_000)), (8, "m1", _t(5_000))],
                               "pid INT, pkey STRING, t TIMESTAMP_NTZ")
    plan = BinPlan()
    prepared = prepare_intervals(iv, "ikey", "lo", "hi", plan)
    joined = range_join(prepared, prepare_points(pt, "pkey", "t", plan, dedupe_on=("pid",)),
                        interval_key="ikey", point_key="pkey", plan=plan)
    assert sorted(r.pid for r in joined.collect()) == [7, 8]


def test_more_readings_are_joined_by_more_tasks(spark, sf0001, monkeypatch):
    few = Telemetry.from_tables(spark, sf0001)
    assert few.join_tasks(STAGE_1) == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(telemetry, "READINGS_PER_TASK", 20)
    many = Telemetry.from_tables(spark, sf0001)
    readings = many.messages[STAGE_1.topic.topic].count()
    assert many.join_tasks(STAGE_1) == -(-readings // 20)
    assert many.pairs(STAGE_1).rdd.getNumPartitions() >= readings // 20
    assert sorted(map(str, few.pairs(STAGE_1).collect())) == sorted(map(str, many.pairs(STAGE_1).collect()))
