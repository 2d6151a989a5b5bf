"""Small SQL text helpers shared by the reference SQL of each report.

The reference SQL states in plain DuckDB-compatible SQL what each report
returns; the test suite runs it over the same Parquet tables and compares.
"""

from __future__ import annotations

from lagwatch.config import DEFAULT_MARKETS


def pct(num: str, den: str) -> str:
    """Half-up percentage to 2 places in integer arithmetic; null for a zero denominator."""
    return (
        f"CASE WHEN ({den}) > 0 THEN CAST((CAST({num} AS HUGEINT) * 20000 + ({den})) "
        f"// (2 * ({den})) AS DOUBLE) / 100 END"
    )


def signed_pct(num: str, den: str) -> str:
    """Like ``pct`` for a numerator of either sign, rounding half away from zero."""
    return (
        f"CASE WHEN ({den}) > 0 THEN sign({num}) * CAST((abs(CAST({num} AS HUGEINT)) * 20000 + ({den})) "
        f"// (2 * ({den})) AS DOUBLE) / 100 END"
    )


def bucket_label(ordinal: str) -> str:
    """Label of a bucket number."""
    return (
        f"CASE {ordinal} WHEN 1 THEN '1 day' WHEN 8 THEN '8 days and above' "
        f"ELSE CAST({ordinal} AS VARCHAR) || ' days' END"
    )


MARKETS_IN = "(" + ", ".join(f"'{m}'" for m in DEFAULT_MARKETS) + ")"
