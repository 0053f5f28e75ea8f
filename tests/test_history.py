"""Month-end features and the back-test: nothing dated after a cutoff counts, and ranks give the exact AUC."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from meterwise.plans import history
from meterwise.sources.raw import RawTables

from .conftest import same_rows


def test_rank_quality_equals_all_pairs(spark):
    rng, rows = random.Random(2), []
    for cutoff, n in ((dt.date(2022, 7, 1), 57), (dt.date(2022, 10, 1), 20), (dt.date(2023, 1, 1), 3)):
        rows += [(cutoff, k, float(n > 3 and rng.random() < 0.3), rng.choice([0.1, 0.2, 0.2, 0.5, 0.9])) for k in range(n)]
    got = {r.cutoff: r for r in history.ranking_quality(spark.createDataFrame(rows, "cutoff date, customer_key long, label double, score double")).collect()}
    for cutoff, group in itertools.groupby(rows, key=lambda r: r[0]):
        group = list(group)
        left, stayed = ([r[3] for r in group if r[2] == x] for x in (1.0, 0.0))
        pairs = [(a > b) + (a == b) / 2 for a in left for b in stayed]
        best = sorted(group, key=lambda r: (-r[3], r[1]))[: -(-len(group) // 10)]
        r = got[cutoff]
        assert (r.subscribers, r.churners, r.top_tenth_churners) == (len(group), len(left), sum(x[2] for x in best))
        assert r.auc == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)


def test_scores_in_a_session_that_observed_a_query(spark):
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("n")).collect()
    cutoff, k = dt.date(2022, 10, 1), F.col("id")
    left = F.when(k % 4 == 0, F.lit(dt.date(2022, 8, 9)))
    people = spark.range(200).select(k.alias("customer_key"), F.lit(dt.date(2022, 1, 5)).alias("signup_date"),
                                     left.isNotNull().alias("churn_flag"), left.alias("churn_date"))
    past = spark.range(200).select(k.alias("customer_key"), F.explode(F.array(F.lit(dt.date(2022, 7, 1)), F.lit(cutoff))).alias("as_of"),
                                   *[(k % 7).alias(c) for c in history.INPUTS])
    assert history.scores_at(past, people, cutoff).where("score between 0 and 1").count() == 150


def test_later_data_changes_no_score_and_months_update_alone(spark, data_root, scratch):
    cutoff = dt.date(2022, 10, 1)
    raw = RawTables(spark, f"{data_root}/sf0.001")
    stored = history.publish_history(raw, f"{scratch}/a")
    # Made-up usage and bills after the cutoff, ten times as high.
    later = lambda df, date, money: df.withColumn(money, F.when(F.col(date) >= F.lit(cutoff), F.col(money) * 10).otherwise(F.col(money)).cast(df.schema[money].dataType))
    changed = f"{scratch}/changed"
    later(raw.usage, "usage_date", "units").write.parquet(f"{changed}/fact_usage.parquet")
    later(raw.billing, "bill_month", "billed_amount").write.parquet(f"{changed}/fact_billing.parquet")
    for name in ("tariff_plans", "dim_customer"):
        raw.table(name).write.parquet(f"{changed}/{name}.parquet")
    other = history.publish_history(RawTables(spark, changed), f"{scratch}/b")
    until = lambda df: df.where(F.col("as_of") <= F.lit(cutoff)).collect()
    assert same_rows(until(stored), until(other)) and not same_rows(stored.collect(), other.collect())
    a, b = (history.scores_at(h, raw.customers, cutoff).collect() for h in (stored, other))
    assert len(a) > 50 and same_rows(a, b)
    # The stored months of the first table, brought up to date for the changed months only, give the second.
    months = [m for m in history.months_with_rows(raw) if m >= cutoff]
    assert same_rows(history.publish_history(RawTables(spark, changed), f"{scratch}/a", months).collect(), other.collect())


def test_history_is_written_by_as_many_tasks_as_its_rows_need(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(history, "tasks_for", lambda rows: 24)
    written = history.publish_history(RawTables(spark, f"{data_root}/sf0.001"), scratch)
    files = written.select("as_of", F.input_file_name().alias("file")).distinct().groupBy("as_of").count().agg(F.max("count")).first()[0]
    assert files > int(spark.conf.get("spark.sql.shuffle.partitions"))
