"""Stored tables under failures and several writers, strict decoding, and jobs by name."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import types as T

from stagewise.functions.timecols import parse_plant_time
from stagewise.plans.user_sql import run_sql_file, split_statements
from stagewise.sources import catalog
from stagewise.sources.decode import decode, quarantine
from stagewise.sources.topics import SENSOR_A

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])

# Made-up message texts; only the first two are one JSON object.
MESSAGES = ['{"unit": "m1", "status": "a}] b"}', ' {"unit": null} \n', '{"unit": "m1"} garbage', '{"unit": "m1"}{"unit": "m2"}', '{"unit": "m1"}, {"unit": "m2"}',
            '{"unit": "m1"}] x', '{"unit": "m1"}} x', '{"unit": "m1"},', '[{"unit": "m1"}]', "heartbeat", "", None]


def test_text_after_the_object_makes_a_message_invalid(spark):
    rows = [(k, 0, None, text) for k, text in enumerate(MESSAGES)]
    table = spark.createDataFrame(rows, "msg_offset long, topic_partition int, published_at timestamp, value string")
    assert sorted(r.msg_offset for r in decode(table, SENSOR_A).collect()) == [0, 1]
    assert sorted(r.msg_offset for r in quarantine(table, SENSOR_A).collect()) == list(range(2, len(MESSAGES)))


def test_a_time_with_a_line_end_is_none(spark):
    rows = spark.createDataFrame([("2026-03-05T14:22:01",), ("2026-03-05T14:22:01\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_plant_time(rows.t)).collect()] == [False, True]


def test_writers_and_readers_of_one_table_do_not_disturb_each_other(spark):
    def store(n: int) -> str:
        return catalog.store_table(spark.range(n).selectExpr("id AS k", "'x' AS v"), SCHEMA, "shared", "safe_writes")

    name = store(5)
    reader = spark.table(name)
    with ThreadPoolExecutor(3) as pool:
        assert set(pool.map(store, [10, 20, 30] * 3)) == {name}
    assert reader.count() == 5 and spark.table(name).count() in (10, 20, 30)
    other = T.StructType([T.StructField("w", T.DoubleType())])
    catalog.store_table(spark.range(2).selectExpr("double(id) AS w"), other, "shared", "safe_writes")
    assert spark.table(name).schema == other and spark.table(name).count() == 2


def test_a_view_does_not_hide_a_stored_table(spark):
    catalog.store_table(spark.range(3).selectExpr("id AS k", "'x' AS v"), SCHEMA, "hidden", "safe_writes")
    spark.range(99).createOrReplaceTempView("hidden")
    current = spark.catalog.currentDatabase()
    assert catalog.run_sql(spark, "SELECT count(*) AS n FROM hidden", "safe_writes").first().n == 3
    assert spark.catalog.currentDatabase() == current
    spark.catalog.dropTempView("hidden")


def test_sql_files(spark, odd, tmp_path):
    text = "CREATE OR REPLACE TEMPORARY VIEW x AS SELECT ';' AS s; /* a; b */ SELECT * FROM x -- c;"
    assert len(split_statements(text)) == 2
    (tmp_path / "job.sql").write_text(text)
    assert run_sql_file(spark, odd, str(tmp_path / "job.sql")).first().s == ";"
    with pytest.raises(FileNotFoundError, match="missing.sql"):
        run_sql_file(spark, odd, str(tmp_path / "missing.sql"))
