"""Reference SQL (DuckDB dialect) for the stored-table jobs: a table read back
holds exactly the rows of the job that stored it."""

from __future__ import annotations

from stagewise.plans.core_sql import PRODUCT_SENSOR_EVENTS_SQL, PRODUCT_SUMMARY_SQL

PRODUCT_SUMMARY_TABLE_SQL = PRODUCT_SUMMARY_SQL
PRODUCT_DETAIL_TABLE_SQL = PRODUCT_SENSOR_EVENTS_SQL
