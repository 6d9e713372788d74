"""Fields that a message repeats, on texts made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from stagewise.sources.decode import _plain_object, classify, decode, quarantine, sent_fields
from stagewise.sources.topics import SENSOR_A


def test_a_repeated_field_is_no_fault(spark):
    texts = ['{"unit":"m1","x":1,"x":2}', '{"unit":"m1","unit":"m2"}', '{"unit":"m1"}]', '{"unit":"m1","x":', '{"x":{"y":1,"y":2}}']
    rows = spark.createDataFrame([(k, 0, None, t) for k, t in enumerate(texts)],
                                 "msg_offset long, topic_partition int, published_at timestamp, value string")
    assert [(r.msg_offset, r.unit) for r in decode(rows, SENSOR_A).orderBy("msg_offset").collect()] == [(0, "m1"), (1, "m2"), (4, None)]
    assert sorted(r.msg_offset for r in quarantine(rows, SENSOR_A).collect()) == [2, 3]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_decoded_rows_are_not_taken_for_small(spark, tmp_path):
    """Spark broadcasts a table that it takes for small, whatever its real size."""
    text = F.format_string('{"unit":"m%d","status":"RUNNING","value_temp":1.5}', "id")  # made up for this test
    spark.range(20000).select(F.col("id").alias("msg_offset"), F.lit(0).alias("topic_partition"), F.current_timestamp().alias("published_at"),
                              text.alias("value")).write.parquet(str(tmp_path / "messages"))
    landed = spark.read.parquet(str(tmp_path / "messages"))
    decoded = decode(landed, SENSOR_A, dedupe=False)
    assert decoded.count() == 20000

    def taken_for(rows):
        return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))

    assert taken_for(decoded) > taken_for(landed) / 4


def test_sent_fields_keep_each_type_of_a_repeated_field(spark):
    texts = ['{"a": 1, "a": "x", "a": 2, "\\u0061b": null, "o": {"in": [1]}, "l": [], "t": true}', "{}", "[]", "junk",
             '{"a": 1} {"b": 2}', "{'a': 1}", None, ""]  # made up for this test
    rows = spark.createDataFrame([(t,) for t in texts], "value string")
    found = [sorted(map(tuple, r.fields)) for r in sent_fields(rows).select("fields").collect()]
    assert found == [[("a", "number"), ("a", "string"), ("ab", "null"), ("l", "array"), ("o", "object"), ("t", "boolean")], []]


def test_plain_messages_decode_like_any_other(spark):
    """A tab before the closing brace keeps a message from being plain, but changes nothing else."""
    numbers = ["0", "-0", "-0.0", "-0.50", "28.05", "1e3", "007", "1.", "123456789012345", "0.12345678901234567", "9" * 40, '"1.5"', "null", "true"]
    fields = [f'"value_temp": {n}' for n in numbers] + [
        '"unit": "m1", "event_time_str": "2026-03-05T14:22:01.123456"', '"unit":"m1","unit":null', '"unit": ""', '"unit": 5', '"UNIT": 5',
        '"unit": "caf\u00e9 \U0001f600", "status": "a,b:{}]}"', '"unit": "\\u006d1"', '"fw": {"unit": 5}', '"fw": 7, "unit": "m1"', '"unit": "a\tb"',
        '"unit": "m1",', ", ".join(f'"x{k}": {k}' for k in range(3000)) + ', "unit": "m1"']  # made up for this test
    rows = [(k, p, None, f"{{{text}{end}}}") for k, text in enumerate(fields) for p, end in enumerate(["", "\t"])]
    messages = spark.createDataFrame(rows, "msg_offset long, topic_partition int, published_at timestamp, value string")
    plain = {(r.msg_offset, r.topic_partition) for r in messages.where(F.col("value").rlike(_plain_object(SENSOR_A))).collect()}
    assert {(0, 0), (4, 0), (8, 0), (14, 0), (15, 0), (22, 0)} <= plain and not any(p for _, p in plain)

    def seen(found):
        by_ending = [[], []]
        for row in found.orderBy("msg_offset").collect():
            values = row.asDict()
            by_ending[values.pop("topic_partition")].append(str(values))
        return by_ending

    for found in (decode(messages, SENSOR_A), classify(messages, SENSOR_A).drop("value")):
        first, second = seen(found)
        assert first and first == second
