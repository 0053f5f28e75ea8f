"""Typed access to the raw tables.

``conform_schema`` binds a file's columns to a declared schema by name, ignoring case:
each declared column is cast to its type, a missing one becomes a typed null, and
undeclared columns are dropped. Casts that match the file's own types are removed by
the optimizer, so filters and column pruning still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import RAW_SCHEMAS
from .storage import path_exists


def conform_schema(df: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Project ``df`` onto a declared schema, binding columns by case-insensitive name."""
    if isinstance(schema, str):
        schema = RAW_SCHEMAS[schema]
    by_lower = {}
    for name in df.columns:
        by_lower.setdefault(name.lower(), name)
    cols: list[Column] = []
    for field in schema.fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{source}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Location of a raw table under ``data_dir``, on any file system: ``<table>.parquet`` or a ``<table>`` folder."""
    folder = f"{data_dir.rstrip('/')}/{table}"
    return f"{folder}.parquet" if path_exists(spark, f"{folder}.parquet") or not path_exists(spark, folder) else folder


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one raw table by its declared schema."""
    return conform_schema(spark.read.parquet(table_path(spark, data_dir, table)), table)


class RawTables:
    """Lazy, typed handles on the raw tables below one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    @property
    def tariffs(self) -> DataFrame:
        return self.table("tariff_plans")

    @property
    def customers(self) -> DataFrame:
        return self.table("dim_customer")

    @property
    def usage(self) -> DataFrame:
        return self.table("fact_usage")

    @property
    def billing(self) -> DataFrame:
        return self.table("fact_billing")

    @property
    def ledger(self) -> DataFrame:
        return self.table("anomaly_ledger")
