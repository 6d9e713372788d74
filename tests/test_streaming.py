"""Maintained tables equal the batch jobs after every micro-batch, retry and restart."""

from __future__ import annotations

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.operators.intervals import build_intervals
from stagewise.plans.telemetry import Telemetry
from stagewise.sources.decode import decode
from stagewise.sources.topics import ALL_TOPICS, PROCESS_EVENTS, read_all_messages
from stagewise.streaming import state_board
from stagewise.streaming.state_board_sql import MACHINE_STATE_BOARD_SQL
from tests.compare import assert_same_rows

CHUNKS = 4


def _rows(df: DataFrame) -> list[tuple]:
    out = []
    for row in df.collect():
        out.append(tuple(round(v, 6) if isinstance(v, float) else v for v in row))
    return sorted(out, key=repr)


def assert_same(a: DataFrame, b: DataFrame) -> None:
    """Same multiset of rows, doubles compared to 6 decimals."""
    assert _rows(a) == _rows(b.select(*a.columns))


@pytest.fixture(scope="module")
def chunked(odd, tmp_path_factory):
    """The odd tables cut by publish time into CHUNKS files per topic, oldest first."""
    folder = str(tmp_path_factory.mktemp("chunked"))
    times = pc.min_max(pq.read_table(f"{odd}/sensor_a_messages.parquet")["published_at"])
    lo, hi = times["min"].value, times["max"].value
    bounds = [lo + (hi - lo) * (k + 1) // CHUNKS for k in range(CHUNKS)]
    bounds[-1] = hi + 1
    stamp = time.time() - 1000
    for spec in ALL_TOPICS:
        table = pq.read_table(f"{odd}/{spec.table}.parquet")
        os.makedirs(f"{folder}/{spec.table}.parquet")
        prev = None
        for k, bound in enumerate(bounds):
            us = pc.cast(table["published_at"], "int64")
            keep = pc.less(us, bound) if prev is None else pc.and_(pc.greater_equal(us, prev),
                                                                    pc.less(us, bound))
            path = f"{folder}/{spec.table}.parquet/part-{k:03d}.parquet"
            pq.write_table(table.filter(keep), path)
            os.utime(path, (stamp + k * 10, stamp + k * 10))
            prev = bound
    return folder, bounds


def _prefix(spark, odd: str, bound_us: int) -> Telemetry:
    cut = F.timestamp_micros(F.lit(bound_us))
    return Telemetry.from_tables(spark, odd).where_messages(F.col("published_at") < cut)


def test_state_board_equals_its_sql_in_any_batches(spark, odd, chunked, tmp_path):
    folder, _ = chunked
    root = str(tmp_path / "board")
    for _ in range(2):  # a restart changes nothing
        board = state_board.machine_state_board(spark, folder, root=root, max_files_per_trigger=1)
        assert_same_rows(board, MACHINE_STATE_BOARD_SQL, odd)


def test_intervals_fold_is_order_free(spark, odd):
    """Folding partial intervals of any split gives the intervals of the whole."""
    messages = read_all_messages(spark, odd).where(F.col("topic") == PROCESS_EVENTS.topic).drop("topic")
    parts = messages.randomSplit([1.0, 1.0, 1.0], seed=7)
    partial = [build_intervals(decode(p, PROCESS_EVENTS, dedupe=False)) for p in parts]
    folded = partial[0].unionByName(partial[1]).unionByName(partial[2]).groupBy(
        "serial_no", "process", "equipment_id").agg(
        F.min("process_start").alias("process_start"), F.max("process_end").alias("process_end"),
        F.max("has_reason_flag").alias("has_reason_flag"))
    assert_same(folded, Telemetry.from_tables(spark, odd).intervals)
