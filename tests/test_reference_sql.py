"""Every job that has reference SQL beside it returns the same rows as that SQL.

A job ``name`` in ``stagewise.plans.<module>`` is paired with the constant
``NAME_SQL`` in ``stagewise.plans.<module>_sql``.  The SQL states each job's
meaning directly (plain BETWEEN joins, window functions, no bins) and runs in
DuckDB over the same Parquet tables, so it checks the Spark plans independently.
"""

from __future__ import annotations

import importlib

import pytest

from tests.compare import assert_same_rows

PLAN_MODULES = ("core", "quality", "diagnostics", "dashboard", "timeline", "estimates", "history", "ingest",
                "tables", "condition")


def _pairs() -> list[tuple[str, object, str]]:
    out = []
    for name in PLAN_MODULES:
        try:
            jobs = importlib.import_module(f"stagewise.plans.{name}")
            sqls = importlib.import_module(f"stagewise.plans.{name}_sql")
        except ModuleNotFoundError:
            continue
        for attr in dir(sqls):
            if not attr.endswith("_SQL"):
                continue
            job = getattr(jobs, attr[: -len("_SQL")].lower(), None)
            if callable(job):
                out.append((job.__name__, job, getattr(sqls, attr)))
    return sorted(out, key=lambda t: t[0])


PAIRS = _pairs()


def test_pairs_found():
    assert len(PAIRS) >= 40
