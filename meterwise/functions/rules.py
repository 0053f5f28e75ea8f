"""First-match rule lists turned into ``CASE WHEN`` chains.

A rule list is a sequence of ``(condition, value)`` pairs plus a default; the first
condition that holds gives the value. Keeping the rules as data lets a team change
thresholds and labels without touching the job code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Sequence[tuple[Column, object]], default: object = None) -> Column:
    expr = None
    for condition, value in rules:
        value_col = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(condition, value_col) if expr is None else expr.when(condition, value_col)
    default_col = default if isinstance(default, Column) else F.lit(default)
    return default_col if expr is None else expr.otherwise(default_col)
