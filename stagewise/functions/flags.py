"""Disturbance flags.

A reading disturbs its stage when its status is present and is anything other
than exactly ``RUNNING`` (so ``IDLE``, ``running`` and ``RUNNING `` all count).
A marker disturbs its interval when it carries any reason, whatever its type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NORMAL_STATUS = "RUNNING"


def non_running_status(status: Column) -> Column:
    """1 when the status is present and not exactly RUNNING, else 0."""
    return F.when(status.isNotNull() & (status != F.lit(NORMAL_STATUS)), 1).otherwise(0)


def reason_present(reason: Column) -> Column:
    return F.when(reason.isNotNull(), 1).otherwise(0)


def any_flag(*flags: Column) -> Column:
    """OR of 0/1 flags where a missing (NULL) flag counts as 0; never NULL."""
    out = F.lit(False)
    for flag in flags:
        out = out | (F.coalesce(flag, F.lit(0)) == 1)
    return out
