"""Run a job from the command line.

    python -m meterwise.cli JOB DATA_DIR [--out OUT_DIR] [--master local[8]]

``DATA_DIR`` holds the raw tables (``tariff_plans``, ``dim_customer``, ``fact_usage``,
``fact_billing``, ``anomaly_ledger``) as Parquet. Jobs that publish tables write below
``--out`` (or the shared folder named by ``spark.checkpoint.dir``); the job's result is
shown as its first rows.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import advice, allowances, assurance, billing, catalog, churn, closing, diagnosis, history, loading, rating, reconciliation, recovery, retention, review, trends
from .session import build_session
from .streaming import jobs as streams

JOBS = {
    "revenue_reconciliation": reconciliation.revenue_reconciliation,
    "reconciliation_month_upsert": reconciliation.reconciliation_month_upsert,
    "detection_scorecard": assurance.detection_scorecard,
    "control_test_scorecard": assurance.control_test_scorecard,
    "usage_allowance_overage": allowances.usage_allowance_overage,
    "leakage_by_region_month": assurance.leakage_by_region_month,
    "ledger_impact_by_month": assurance.ledger_impact_by_month,
    "plan_downgrade_signal": assurance.plan_downgrade_signal,
    "downgrade_before_churn": assurance.downgrade_before_churn,
    "mom_revenue_drop": assurance.mom_revenue_drop,
    "monthly_revenue_by_charge_type": assurance.monthly_revenue_by_charge_type,
    "unbilled_rental_months": assurance.unbilled_rental_months,
    "unbilled_customer_months": assurance.unbilled_customer_months,
    "billing_without_usage": assurance.billing_without_usage,
    "duplicate_bill_lines": assurance.duplicate_bill_lines,
    "usage_cdr_duplicates": assurance.usage_cdr_duplicates,
    "rental_rate_mismatch": assurance.rental_rate_mismatch,
    "plan_mismatch_usage": assurance.plan_mismatch_usage,
    "bill_line_exceptions": assurance.bill_line_exceptions,
    "usage_quarantine": assurance.usage_quarantine,
    "customer_revenue_summary": assurance.customer_revenue_summary,
    "bill_run": billing.bill_run,
    "bill_line_fingerprint": billing.bill_line_fingerprint,
    "sequential_ids": billing.number_usage,
    "exact_size_sample": billing.exact_usage_line_sample,
    "fault_injection": billing.fault_injection,
    "billing_gate": billing.billing_gate,
    "billing_gate_report": billing.billing_gate_report,
    "month_end_close": closing.month_end_close,
    "orphan_usage_recovery": recovery.orphan_usage_recovery,
    "billing_correction_run": recovery.billing_correction_run,
    "rating_error_diagnosis": diagnosis.rating_error_diagnosis,
    "billing_date_fanout": diagnosis.billing_date_fanout,
    "clean_bill_recovery": review.clean_bill_recovery,
    "reconciliation_tolerance_curve": review.reconciliation_tolerance_curve,
    "revenue_bridge": review.revenue_bridge,
    "plan_optimization": advice.plan_optimization,
    "plan_catalog": catalog.plan_catalog,
    "next_cheaper_plan": catalog.next_cheaper_plan,
    "customer_tenure": catalog.customer_tenure,
    "active_customer_months": catalog.active_customer_months,
    "usage_rating": rating.usage_rating,
    "rated_usage_upsert": rating.rated_usage_upsert,
    "raw_load": loading.raw_load,
    "data_quality_profile": loading.data_quality_profile,
    "star_schema_build": loading.star_schema_build,
    "load_validation_report": loading.load_validation_report,
    "churn_feature_table": churn.churn_feature_table,
    "churn_feature_history": history.churn_feature_history,
    "churn_backtest": history.churn_backtest,
    "signup_cohort_retention": churn.signup_cohort_retention,
    "monthly_churn_rate": churn.monthly_churn_rate,
    "churn_rate_by_plan": churn.churn_rate_by_plan,
    "complaint_churn_profile": churn.complaint_churn_profile,
    "silent_active_months": churn.silent_active_months,
    "churn_model_training": churn.churn_model_training,
    "churn_scoring": churn.churn_scoring,
    "churn_feature_importance": churn.churn_feature_importance,
    "churn_top_risks": churn.churn_top_risks,
    "churn_model_tuning": churn.churn_model_tuning,
    "weekly_churn_monitor": retention.weekly_churn_monitor,
    "weekly_monitor_summary": retention.weekly_monitor_summary,
    "churn_alert_log": retention.churn_alert_log,
    "retention_campaign": retention.retention_campaign,
    "campaign_summary": retention.campaign_summary,
    "crm_export": retention.crm_export,
    "rolling_usage_90_rows": trends.rolling_usage_90_rows,
    "rolling_usage_90_days": trends.rolling_usage_90_days,
    "daily_usage_trend": trends.daily_usage_trend,
    "usage_mix_by_event_type_month": trends.usage_mix_by_event_type_month,
    "arpu_by_segment_month": trends.arpu_by_segment_month,
    "weekend_usage_share": trends.weekend_usage_share,
    "quarterly_revenue_by_region": trends.quarterly_revenue_by_region,
    "daily_charge_outliers": trends.daily_charge_outliers,
    "top_customers_by_revenue": trends.top_customers_by_revenue,
    "fleet_usage_profile": trends.fleet_usage_profile,
    "approx_active_customers_by_month": trends.approx_active_customers_by_month,
    "approx_daily_charge_quantiles": trends.approx_daily_charge_quantiles,
    "approx_top_usage_customers": trends.approx_top_usage_customers,
    "usage_stream_rating": streams.usage_stream_rating,
    "usage_stream_daily_totals": streams.usage_stream_daily_totals,
    "usage_stream_monthly_expected": streams.usage_stream_monthly_expected,
    "billing_stream_duplicate_alerts": streams.billing_stream_duplicate_alerts,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--out", default=None, help="output folder for published tables")
    parser.add_argument("--master", default=None)
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    job = JOBS[args.job]
    kwargs = {"out_dir": args.out} if args.out and "out_dir" in inspect.signature(job).parameters else {}
    job(spark, args.data_dir, **kwargs).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
