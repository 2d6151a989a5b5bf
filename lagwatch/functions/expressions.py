"""Built-in column expressions used by every report.

All of them are plain Catalyst expressions, so they run inside whole-stage
code generation; no row ever passes through a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lagwatch.config import (
    BUCKET_LABELS,
    OUTCOME_DELIVERED,
    OUTCOME_FAILED,
    STAGE_VARIANTS,
    STATUS_DELIVERED,
    STATUS_FAILED,
    TAIL_FROM,
)

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_stage_time(*variants: ColumnOrName) -> Column:
    """Latest non-null variant of a stage; null only when every variant is null.

    ``greatest`` skips nulls, which is what "latest available value" means.
    ``coalesce`` would be wrong: an updated value may be older than the primary.
    """
    cols = [_col(v) for v in variants]
    return cols[0] if len(cols) == 1 else F.greatest(*cols)


def stage_time(stage: str) -> Column:
    """Resolved time of ``rts``, ``tts``, ``fd`` or ``delivered`` from the wide columns."""
    return latest_stage_time(*STAGE_VARIANTS[stage])


def cohort_month(ts: ColumnOrName) -> Column:
    """Cohort month ``yyyy-MM`` of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


def classify_outcome(status: ColumnOrName) -> Column:
    """``Failed`` for a failed delivery, ``Delivered`` for a delivery, else null."""
    s = _col(status)
    return F.when(s == STATUS_FAILED, OUTCOME_FAILED).when(s == STATUS_DELIVERED, OUTCOME_DELIVERED)


def day_lag(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Signed number of calendar-date boundaries between two times.

    23:00 to 01:00 two dates later counts 2, not the 1 elapsed day.
    """
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def outcome_end(
    outcome: ColumnOrName = "outcome",
    fd_time: ColumnOrName = "fd_time",
    delivered_time: ColumnOrName = "delivered_time",
) -> Column:
    """The time that ends a journey: failure time if failed, delivery time if delivered.

    There is no fallback to the other outcome's time.
    """
    o = _col(outcome)
    return F.when(o == OUTCOME_FAILED, _col(fd_time)).when(o == OUTCOME_DELIVERED, _col(delivered_time))


def bucket_ordinal(days: ColumnOrName) -> Column:
    """Bucket number 1..8 of a day lag: 0 and 1 share bucket 1, 8 or more is 8.

    A null lag stays null (the clamp alone would turn it into 1).
    """
    d = _col(days)
    return F.when(d.isNotNull(), F.least(F.greatest(d, F.lit(1)), F.lit(TAIL_FROM)))


def bucket_label(ordinal: ColumnOrName) -> Column:
    """Report label of a bucket number; null for null."""
    o = _col(ordinal)
    return F.when(o.isNotNull(), F.element_at(F.array(*[F.lit(x) for x in BUCKET_LABELS]), o.cast("int")))


def label_ordinal(label: ColumnOrName) -> Column:
    """Bucket number of a report label; unknown labels sort last as 9."""
    pos = F.array_position(F.array(*[F.lit(x) for x in BUCKET_LABELS]), _col(label))
    return F.when(pos > 0, pos.cast("int")).otherwise(F.lit(len(BUCKET_LABELS) + 1))


def _round_half_up_ratio(num: Column, den: Column) -> Column:
    """round(100 * num / den, 2) with half-up (away from zero) rounding, exactly.

    Computed in integer decimal arithmetic, so 0.575 rounds to 0.58 and no
    floating-point error can move a value across a rounding boundary.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    a = F.abs(n) * F.lit(20000) + d
    b = d * F.lit(2)
    q = (a - F.pmod(a, b)) / b
    signed = F.when(n < 0, -q).otherwise(q)
    return signed.cast("double") / F.lit(100.0)


def safe_pct(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Percentage 100 x num / den rounded half-up to 2 places; null when den is 0 or null."""
    n, d = _col(num), _col(den)
    return F.when(d > 0, _round_half_up_ratio(n, d))


def pct_point_change(
    num: ColumnOrName, den: ColumnOrName, prev_num: ColumnOrName, prev_den: ColumnOrName
) -> Column:
    """100 x (num/den - prev_num/prev_den) rounded half-up to 2 places, from exact counts."""
    a, b, c, d = (_col(x).cast("decimal(38,0)") for x in (num, den, prev_num, prev_den))
    return F.when((b > 0) & (d > 0), _round_half_up_ratio(a * d - c * b, b * d))


def clean_text(text: ColumnOrName) -> Column:
    """Text with surrounding white space removed."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def normalized_payment(payment: ColumnOrName = "payment_method_type") -> Column:
    """Payment type with case and surrounding white space ignored (``cod`` is ``COD``)."""
    return F.upper(clean_text(payment))


def exact_fraction(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den as a decimal with 18 places, for exact ordering and equality of ratios.

    Equal fractions give equal values and distinct fractions with denominators
    below 10^8 stay distinct and correctly ordered, which doubles do not
    guarantee.  Null when den is 0 or null.
    """
    n, d = _col(num), _col(den)
    return F.when(d > 0, n.cast("decimal(38,18)") / d.cast("decimal(20,0)"))


def monday_of(ts: ColumnOrName) -> Column:
    """Date of the Monday that starts the week holding ``ts``."""
    d = F.to_date(_col(ts))
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def outcome_lag(anchor: ColumnOrName = "tts_time") -> Column:
    """Calendar days from ``anchor`` (RTS or TTS time) to the outcome's own end time."""
    return day_lag(outcome_end(), anchor)


def lag_bucket(days: ColumnOrName) -> Column:
    """Bucket label of a day lag: '1 day' for 0 or 1, 'N days' to 7, '8 days and above'."""
    return bucket_label(bucket_ordinal(days))
