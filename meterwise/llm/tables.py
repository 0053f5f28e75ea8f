"""Corpus tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One of the corpus tables (``documents``, ``embeddings``, ``pages``, ``benchmark``, ``labels``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")
