"""Operators checked against brute-force versions on rows built in the test, odd rows included."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal as D

from pyspark.sql import functions as F

from meterwise.operators import joins
from meterwise.operators.ids import sequential_ids
from meterwise.operators.joins import lookup_join
from meterwise.operators.sampling import exact_size_sample, in_exact_sample, sample_size
from meterwise.operators.sketches import approx_distinct_by
from meterwise.operators.usage import daily_charges


def skewed_rows(n=3000, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        cust = "HOT" if rng.random() < 0.34 else f"C{rng.randint(1, 200):04d}"
        rows.append((i, cust, dt.date(2022, 1, 1) + dt.timedelta(days=rng.randint(0, 60)), D(rng.randint(0, 999)) / 100))
    rows += rows[:25]  # exact repeats
    rows.append((n + 1, None, dt.date(2022, 1, 1), None))  # nulls
    return rows


SCHEMA = "id long, customer_id string, day date, amount decimal(12,2)"


def test_sequential_ids_are_gap_free_and_partition_independent(spark):
    rows = skewed_rows()
    base = spark.createDataFrame(rows, SCHEMA)
    order = ["day", "customer_id", "id"]
    a = {tuple(r[:4]) + (r.seq,) for r in sequential_ids(base.repartition(3), order, start=100).collect()}
    b = {tuple(r[:4]) + (r.seq,) for r in sequential_ids(base.repartition(11, "customer_id"), order, start=100).collect()}
    assert a == b
    seqs = sorted(s for *_, s in a)
    assert len(seqs) == len(rows) - 25 or len(seqs) == len(set(seqs))
    got = sequential_ids(base, order, start=100).collect()
    assert sorted(r.seq for r in got) == list(range(101, 101 + len(rows)))
    key = lambda r: (r[2], (r[1] is not None, r[1] or ""), r[0])  # nulls first, as Spark sorts ascending
    assert [tuple(r[:4]) for r in sorted(got, key=lambda r: r.seq)] == [tuple(r) for r in sorted(rows, key=key)]


def test_exact_sample_size_and_repeatability(spark):
    rows = skewed_rows()
    base = spark.createDataFrame(rows, SCHEMA)
    k = sample_size(len(rows), D("0.015"))
    s1 = Counter(tuple(r) for r in exact_size_sample(base.repartition(2), D("0.015"), seed=7).collect())
    s2 = Counter(tuple(r) for r in exact_size_sample(base.repartition(9, "day"), D("0.015"), seed=7).collect())
    s3 = Counter(tuple(r) for r in exact_size_sample(base, D("0.015"), seed=8).collect())
    assert sum(s1.values()) == k and s1 == s2 and s1 != s3
    population = Counter(tuple(r) for r in rows)
    assert all(population[r] >= c for r, c in s1.items())


def test_exact_sample_of_nothing_and_of_few(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_size_sample(empty, D("0.015"), seed=1).count() == 0
    few = spark.createDataFrame(skewed_rows(10)[:10], SCHEMA)
    assert exact_size_sample(few, D("0.015"), seed=1).count() == 1


def test_lookup_join_equals_plain_join(spark):
    facts = spark.createDataFrame(skewed_rows(), SCHEMA)
    dim = spark.createDataFrame([("HOT", "fleet")] + [(f"C{i:04d}", f"s{i % 3}") for i in range(1, 150)],
                                "customer_id string, segment string")
    for how in ("left", "inner", "left_anti", "left_semi"):
        split = lookup_join(facts, dim, "customer_id", how, hot_fraction=0.05)
        plain = facts.join(dim, "customer_id", how)
        assert Counter(map(tuple, split.collect())) == Counter(map(tuple, plain.select(*split.columns).collect()))


def test_approx_distinct_exact_when_small(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r._g: (r.records, r.n) for r in approx_distinct_by(df, F.trunc("day", "month"), "customer_id", "n").collect()}
    months = {}
    for _, c, day, _ in rows:
        m = day.replace(day=1)
        months.setdefault(m, [0, set()])
        months[m][0] += 1
        if c is not None:
            months[m][1].add(c)
    assert got == {m: (v[0], len(v[1])) for m, v in months.items()}


def test_sequential_ids_spread_a_giant_copy_group(spark):
    rows = [(1, "HOT", dt.date(2022, 1, 1), D("1.00"))] * 2500 + skewed_rows(500)
    base = spark.createDataFrame(rows, SCHEMA)
    got = sequential_ids(base, ["day", "customer_id", "id"], chunk=64).collect()
    assert sorted(r.seq for r in got) == list(range(1, len(rows) + 1))
    assert Counter(tuple(r[:4]) for r in got) == Counter(rows)
    capped = sequential_ids(base, ["day", "customer_id", "id"], chunk=64, max_id=1000).collect()
    assert sorted(r.seq for r in capped) == list(range(1, 1001))


def test_exact_sample_with_a_giant_copy_group(spark):
    rows = [(1, "HOT", dt.date(2022, 1, 1), D("1.00"))] * 2000 + skewed_rows(1000)
    base = spark.createDataFrame(rows, SCHEMA)
    got = exact_size_sample(base, D("0.4"), seed=3).collect()
    assert len(got) == sample_size(len(rows), D("0.4"))
    population = Counter(rows)
    assert all(population[r] >= c for r, c in Counter(tuple(r) for r in got).items())


def test_exact_sample_draws_copies_in_proportion(spark):
    rows = [(1, "HOT", dt.date(2022, 1, 1), D("1.00"))] * 60 + [(i, "C", dt.date(2022, 1, 1), D("2.00")) for i in range(2, 42)]
    base = spark.createDataFrame(rows, SCHEMA).coalesce(1).cache()
    drawn = [r.customer_id for seed in range(12) for r in exact_size_sample(base, D("0.1"), seed=seed).collect()]
    assert len(drawn) == 120 and 50 <= drawn.count("HOT") <= 94


def test_sequential_ids_fast_path_for_distinct_rows(spark):
    rows = list({r[0]: r for r in skewed_rows()}.values())
    base = spark.createDataFrame(rows, SCHEMA)
    a = {tuple(r[:4]): r.seq for r in sequential_ids(base.repartition(5), ["id"], distinct_rows=True).collect()}
    b = {tuple(r[:4]): r.seq for r in sequential_ids(base, ["id"]).collect()}
    assert a == b and sorted(a.values()) == list(range(1, len(rows) + 1))


def test_daily_charges_hold_few_rows_in_each_partition(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    customer = F.concat(F.lit("c"), F.pmod("id", F.lit(500)).cast("string")).alias("customer_id")
    rated = spark.range(5000).select(customer, F.date_add(F.lit("2022-01-01").cast("date"), F.floor(F.col("id") / 1000).cast("int")).alias("usage_date"),
                                     F.lit(2).cast("decimal(12,2)").alias("expected_charge"))
    known = spark.range(900).select(F.concat(F.lit("c"), F.pmod("id", F.lit(450)).cast("string")).alias("customer_id"))
    daily = daily_charges(rated, known).withColumn("p", F.spark_partition_id()).collect()
    assert len(daily) == 450 * 5 and {r.daily_charge for r in daily} == {4}
    assert max(Counter(r.p for r in daily).values()) < 250


def test_a_sample_reads_its_input_twice(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(x):
        read.add(1)
        return x

    rows = spark.range(400).select(F.udf(seen, "long")("id").alias("x"))
    assert exact_size_sample(rows, 0.1, seed=3).count() == 40
    assert read.value <= 2 * 400  # once to find the last bucket, once to rank


def test_sample_condition_picks_the_drawn_rows_without_a_shuffle(spark):
    k = F.col("id")
    rows = spark.range(3000).select(k, F.when(k % 3 > 0, (k % 7).cast("decimal(12,2)")).alias("amount"), F.when(k % 5 > 0, k.cast("string")).alias("name"))
    for rate, seed in ((D("0.015"), 7), (D("0.4"), 8), (D("0.0001"), 9), (D("1"), 10)):
        picked = rows.where(in_exact_sample(rows, rate, seed))
        assert "Exchange" not in picked._jdf.queryExecution().toString()
        assert sorted(r.id for r in picked.collect()) == sorted(r.id for r in exact_size_sample(rows, rate, seed).collect())
    assert rows.limit(0).where(in_exact_sample(rows.limit(0), D("0.5"), 1)).count() == 0
