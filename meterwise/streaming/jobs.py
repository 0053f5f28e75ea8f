"""Stream jobs over the usage and billing feeds, each draining its feed and returning the table it keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.raw import RawTables
from ..sources.storage import job_dir
from . import feeds


def usage_stream_rating(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rate usage as it arrives; return the rated table once the feed is drained."""
    base = job_dir(spark, "usage_stream_rating", out_dir, source or data_dir)
    stream = feeds.read_feed(spark, source or feeds.default_source(spark, data_dir, "fact_usage"), "fact_usage",
                             max_files_per_trigger)
    feeds.rate_usage_feed(stream, RawTables(spark, data_dir).tariffs, f"{base}/rated_usage", f"{base}/_checkpoint")
    return feeds.read_rated(spark, f"{base}/rated_usage")


def _totals(spark: SparkSession, data_dir: str, job: str, by_month: bool, out_dir: str | None,
            source: str | None, max_files_per_trigger: int | None) -> DataFrame:
    base = job_dir(spark, job, out_dir, source or data_dir)
    stream = feeds.read_feed(spark, source or feeds.default_source(spark, data_dir, "fact_usage"), "fact_usage",
                             max_files_per_trigger)
    feeds.usage_totals_feed(stream, RawTables(spark, data_dir).tariffs, f"{base}/totals", f"{base}/_checkpoint",
                            by_month)
    return feeds.totals_table(spark, f"{base}/totals", by_month).read()


def usage_stream_daily_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running usage totals per subscriber and day, late records included."""
    return _totals(spark, data_dir, "usage_stream_daily_totals", False, out_dir, source, max_files_per_trigger)


def usage_stream_monthly_expected(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Expected usage amount per customer and month, maintained as records arrive."""
    return _totals(spark, data_dir, "usage_stream_monthly_expected", True, out_dir, source, max_files_per_trigger)


def billing_stream_duplicate_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                    source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for bill lines repeating a fingerprint already billed that customer-month."""
    base = job_dir(spark, "billing_stream_duplicate_alerts", out_dir, source or data_dir)
    stream = feeds.read_feed(spark, source or feeds.default_source(spark, data_dir, "fact_billing"), "fact_billing",
                             max_files_per_trigger)
    return feeds.duplicate_bill_alerts_feed(stream, f"{base}/state", f"{base}/_checkpoint")
