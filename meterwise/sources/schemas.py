"""Declared schemas of the five raw tables.

Files bind to these schemas by column name, ignoring case. Money is DECIMAL, never float.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
UNITS = T.DecimalType(10, 3)
RATE = T.DecimalType(8, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "tariff_plans": _schema(
        ("plan_key", T.LongType()),
        ("plan_id", T.StringType()),
        ("monthly_rental", MONEY),
        ("incl_minutes", T.LongType()),
        ("incl_gb", UNITS),
        ("per_min_rate", RATE),
        ("per_gb_rate", RATE),
    ),
    "dim_customer": _schema(
        ("customer_key", T.LongType()),
        ("customer_id", T.StringType()),
        ("region", T.StringType()),
        ("segment", T.StringType()),
        ("signup_date", T.DateType()),
        ("base_plan_id", T.StringType()),
        ("churn_flag", T.BooleanType()),
        ("churn_date", T.DateType()),
        ("complaint_count", T.LongType()),
    ),
    "fact_usage": _schema(
        ("usage_id", T.LongType()),
        ("customer_id", T.StringType()),
        ("usage_date", T.DateType()),
        ("event_type", T.StringType()),
        ("units", UNITS),
        ("plan_id", T.StringType()),
    ),
    "fact_billing": _schema(
        ("bill_id", T.LongType()),
        ("customer_id", T.StringType()),
        ("bill_month", T.DateType()),
        ("charge_type", T.StringType()),
        ("plan_id", T.StringType()),
        ("billed_amount", MONEY),
        ("bill_line_hash", T.StringType()),
    ),
    "anomaly_ledger": _schema(
        ("ledger_id", T.LongType()),
        ("bill_id", T.LongType()),
        ("customer_id", T.StringType()),
        ("bill_month", T.DateType()),
        ("charge_type", T.StringType()),
        ("anomaly_type", T.StringType()),
        ("amount_impact", MONEY),
        ("detail", T.StringType()),
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)
