"""meterwise: revenue assurance and churn analytics for metered subscriptions on Spark.

The package rates usage, runs bills, reconciles what was used against what was billed,
plants and scores control faults, builds a star schema, and trains and applies a churn
model. Every job is a DataFrame plan that Spark distributes; nothing is collected.

Layout:
    sources    declared raw schemas, typed loading, table publishing
    functions  column expressions shared by jobs (labels, calendar, fingerprints, rules)
    operators  reusable DataFrame operators (rating, ids, sampling, lookups, sketches)
    plans      the jobs, one function per job taking (spark, data_dir)
    streaming  Structured Streaming versions of the usage and billing feeds
    models     the churn classifier pipeline
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
