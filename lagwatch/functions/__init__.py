"""Column expressions: stage resolution, day lags, buckets and percentages."""

from lagwatch.functions.expressions import (
    bucket_label,
    bucket_ordinal,
    classify_outcome,
    clean_text,
    cohort_month,
    day_lag,
    exact_fraction,
    label_ordinal,
    lag_bucket,
    latest_stage_time,
    monday_of,
    normalized_payment,
    outcome_end,
    outcome_lag,
    pct_point_change,
    safe_pct,
    stage_time,
)

__all__ = [
    "bucket_label",
    "bucket_ordinal",
    "classify_outcome",
    "clean_text",
    "cohort_month",
    "day_lag",
    "exact_fraction",
    "label_ordinal",
    "lag_bucket",
    "latest_stage_time",
    "monday_of",
    "normalized_payment",
    "outcome_end",
    "outcome_lag",
    "pct_point_change",
    "safe_pct",
    "stage_time",
]
