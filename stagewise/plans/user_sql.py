"""User-written SQL over the plant relations.

:func:`register_relations` names every relation of one dataset as a
temporary view, under the names a user of the jobs knows: the decoded topics
(``sensor_a_raw``, ``sensor_b_raw``, ``process_events_raw``), the intervals,
both attributions, both stage summaries, the detail and the product summary.
Views are lazy plans, so registering them reads nothing; each statement is
planned and optimised by Spark as a whole, with filters pushed to the scans.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from stagewise.operators.intervals import completed
from stagewise.operators.stages import STAGE_1, STAGE_2
from stagewise.plans.telemetry import Telemetry
from stagewise.sources.topics import PROCESS_EVENTS, SENSOR_A, SENSOR_B


def relations(data: Telemetry) -> dict[str, DataFrame]:
    return {
        "process_events_raw": data.decoded(PROCESS_EVENTS),
        "sensor_a_raw": data.decoded(SENSOR_A),
        "sensor_b_raw": data.decoded(SENSOR_B),
        "process_intervals": data.intervals,
        "completed_intervals": completed(data.intervals),
        "process1_sensor_events": data.pairs(STAGE_1),
        "process2_sensor_events": data.pairs(STAGE_2),
        "process1_summary": data.stage_summary(STAGE_1),
        "process2_summary": data.stage_summary(STAGE_2),
        "product_sensor_events": data.detail(),
        "product_summary": data.product_summary(),
    }


def register_relations(spark: SparkSession, base_dir: str) -> list[str]:
    """Register the relations of the landed tables in ``base_dir`` as temporary views."""
    names = []
    for name, frame in relations(Telemetry.from_tables(spark, base_dir)).items():
        frame.createOrReplaceTempView(name)
        names.append(name)
    return names


_SQL_TOKEN = re.compile(r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|(?P<comment>--[^\n]*|/\*.*?\*/)|(?P<end>;)""", re.DOTALL)


def split_statements(text: str) -> list[str]:
    """Statements of a script, without comments; a semicolon within quotes or a comment ends none."""
    out, current, at = [], "", 0
    for token in _SQL_TOKEN.finditer(text):
        current += text[at:token.start()]
        at = token.end()
        if token["end"]:
            out.append(current)
            current = ""
        else:
            current += " " if token["comment"] else token[0]
    return [s.strip() for s in (*out, current + text[at:]) if s.strip()]


def run_sql_file(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Run a file of SQL statements over the registered relations; the rows of the last one."""
    try:
        text = "\n".join(row.value for row in spark.read.text(path, wholetext=True).collect())
    except AnalysisException as error:
        raise FileNotFoundError(f"no SQL file at {path}") from error
    return apply_user_sql(spark, base_dir, text)


def apply_user_sql(spark: SparkSession, base_dir: str, statements: str | list[str]) -> DataFrame:
    """Run user statements in order over the registered relations; returns the last result."""
    register_relations(spark, base_dir)
    if isinstance(statements, str):
        statements = split_statements(statements)
    if not statements:
        raise ValueError("no SQL statement given")
    result = None
    for number, statement in enumerate(statements, 1):
        try:
            result = spark.sql(statement)
        except PySparkException as error:
            raise ValueError(f"statement {number} of {len(statements)} failed: {statement}") from error
    return result
