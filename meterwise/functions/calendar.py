"""The billing calendar: 18 months from 2022-01-01, and month arithmetic on dates."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BillingPeriod:
    """A run of whole calendar months."""

    start: dt.date = dt.date(2022, 1, 1)
    months: int = 18

    @property
    def last_month(self) -> dt.date:
        return add_months(self.start, self.months - 1)

    @property
    def end_exclusive(self) -> dt.date:
        return add_months(self.start, self.months)

    @property
    def last_day(self) -> dt.date:
        return self.end_exclusive - dt.timedelta(days=1)


def add_months(d: dt.date, n: int) -> dt.date:
    idx = d.year * 12 + (d.month - 1) + n
    return dt.date(idx // 12, idx % 12 + 1, 1)


DEFAULT_PERIOD = BillingPeriod()


def month_start(c: str | Column) -> Column:
    """First day of the month of a date column."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def month_index(c: str | Column) -> Column:
    """year × 12 + month, so whole-month differences ignore the day."""
    c = F.col(c) if isinstance(c, str) else c
    return F.year(c) * 12 + F.month(c)


def in_period(c: str | Column, period: BillingPeriod = DEFAULT_PERIOD) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return (c >= F.lit(period.start)) & (c <= F.lit(period.last_day))
