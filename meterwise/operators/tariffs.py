"""Tariff catalogue operators: the plan dimension, usage rating and the next cheaper plan.

The catalogue has a fixed, small size (one row per tariff), so it is broadcast behind a
size check wherever a fact looks a tariff up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.labels import code, first_upper
from ..sources.schemas import MONEY, RATE
from .joins import SMALL_TABLE_ROWS, broadcast_if_small

# Included messages per tier; any other tier includes none.
INCLUDED_SMS_BY_TIER = {"S": 100, "M": 300, "L": 1000}
# Messages are priced at half the voice minute rate, rounded half-even to cents.
SMS_RATE_FACTOR = "0.5"


def message_rate(per_min_rate: Column) -> Column:
    return F.bround(per_min_rate * F.lit(SMS_RATE_FACTOR).cast(T.DecimalType(2, 1)), 2)


def plan_catalog(tariffs: DataFrame) -> DataFrame:
    """One row per tariff with type, tier, display name, included messages and message rate."""
    plan_type = F.split_part(F.col("plan_id"), F.lit("_"), F.lit(1))
    tier = F.split_part(F.col("plan_id"), F.lit("_"), F.lit(2))
    sms = F.lit(0).cast("long")
    for t, n in reversed(list(INCLUDED_SMS_BY_TIER.items())):
        sms = F.when(F.col("tier") == t, F.lit(n).cast("long")).otherwise(sms)
    return (tariffs
            .withColumn("plan_type", plan_type)
            .withColumn("tier", tier)
            .withColumn("plan_name", F.when(F.col("tier") == "", first_upper("plan_type"))
                        .otherwise(F.concat(first_upper("plan_type"), F.lit(" "), F.col("tier"))))
            .withColumn("incl_sms", sms)
            .withColumn("per_sms_rate", message_rate(F.col("per_min_rate")).cast(RATE))
            .select("plan_key", "plan_id", "plan_name", "plan_type", "tier", "monthly_rental", "incl_minutes",
                    "incl_gb", "incl_sms", "per_min_rate", "per_gb_rate", "per_sms_rate"))


def tariff_lookup(tariffs: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """One tariff per plan_id (the lowest plan_key if a plan_id were repeated), so lookups never fan out.

    The catalogue's size is checked on the plain scan (a cheap count with no shuffle);
    when it is within ``max_rows`` the lookup is hinted for broadcast.
    """
    w = Window.partitionBy("plan_id").orderBy("plan_key")
    lookup = (tariffs.where(F.col("plan_id").isNotNull())
              .withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r"))
    small = tariffs.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(lookup) if small else lookup


def rate_usage(usage: DataFrame, tariffs: DataFrame, charge_col: str = "expected_charge") -> DataFrame:
    """Add the rated charge of each usage record.

    The tariff is the one whose plan_id equals the record's exactly. VOICE uses the minute
    rate, DATA the GB rate and any other event type the message rate; the charge is
    units × rate rounded half-even to cents, and null when the plan is unknown or a
    factor is missing. No allowance is deducted.
    """
    t = tariff_lookup(tariffs).select(
        F.col("plan_id").alias("_t_plan"), F.col("per_min_rate").alias("_t_min"), F.col("per_gb_rate").alias("_t_gb"))
    kind = code("event_type")
    rate = (F.when(kind == "VOICE", F.col("_t_min"))
            .when(kind == "DATA", F.col("_t_gb"))
            .otherwise(message_rate(F.col("_t_min"))))
    charge = F.when(F.col("_t_plan").isNotNull(), F.bround(F.col("units") * rate, 2)).cast(MONEY)
    return (usage.join(t, F.col("plan_id") == F.col("_t_plan"), "left")
            .withColumn(charge_col, charge)
            .drop("_t_plan", "_t_min", "_t_gb"))


def next_cheaper_plan(tariffs: DataFrame) -> DataFrame:
    """For each tariff, the dearest plan of the same type with a strictly lower rental.

    Ties on rental go to the highest plan_key. Region and tier are ignored. The
    catalogue is small, so the self-join stays inside one broadcast.
    """
    base = tariffs.select("plan_key", "plan_id", "monthly_rental",
                          F.split_part(F.col("plan_id"), F.lit("_"), F.lit(1)).alias("_type"))
    cand = broadcast_if_small(base.select(F.col("plan_key").alias("_c_key"), F.col("plan_id").alias("_c_id"),
                                          F.col("monthly_rental").alias("_c_rental"), F.col("_type").alias("_c_type")))
    joined = base.join(cand, (F.col("_type") == F.col("_c_type")) & (F.col("_c_rental") < F.col("monthly_rental")), "left")
    best = F.max_by(F.struct("_c_id", "_c_rental"), F.struct("_c_rental", "_c_key"))
    return (joined.groupBy("plan_key", "plan_id", "monthly_rental").agg(best.alias("_best"))
            .select("plan_id", "monthly_rental", F.col("_best._c_id").alias("new_plan_id"),
                    F.col("_best._c_rental").cast(MONEY).alias("new_rental"), "plan_key"))
