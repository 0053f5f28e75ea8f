"""Bill line fingerprints.

A fingerprint is the lower-case hex SHA-1 of the UTF-8 text
``customer_id|bill_month|charge_type|plan_id|billed_amount`` with the date as yyyy-mm-dd,
the amount with exactly two decimals and a null value as empty text. Values are used as
stored, so lines with equal content get equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def line_fingerprint(customer_id: str | Column = "customer_id", bill_month: str | Column = "bill_month",
                     charge_type: str | Column = "charge_type", plan_id: str | Column = "plan_id",
                     billed_amount: str | Column = "billed_amount") -> Column:
    def c(x):
        return F.col(x) if isinstance(x, str) else x

    parts = [
        c(customer_id),
        F.date_format(c(bill_month), "yyyy-MM-dd"),
        c(charge_type),
        c(plan_id),
        c(billed_amount).cast(T.DecimalType(38, 2)).cast("string"),
    ]
    return F.sha1(F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts]))
