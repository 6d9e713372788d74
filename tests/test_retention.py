"""Old versions of the stored summary go; the others, and readers that have begun, keep their rows."""

from __future__ import annotations

import datetime as dt

import pytest
from stagewise.streaming.retention import summary_retention
from stagewise.streaming.retention_sql import SUMMARY_RETENTION_SQL
from tests.compare import assert_same_rows
from tests.messages import message_table, write_tables


def test_totals_equal_reference_sql(spark, sf0001):
    assert_same_rows(summary_retention(spark, sf0001), SUMMARY_RETENTION_SQL, sf0001)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_no_messages_leave_no_version(spark, tmp_path):
    none = message_table([])
    folder = write_tables(str(tmp_path), {"process-events": none, "sensor-a": none, "sensor-b": none})
    assert summary_retention(spark, folder).collect() == []
