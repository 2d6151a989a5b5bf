"""What becomes of packages as they age, and a daily watch over late failures."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagwatch.config import OUTCOME_FAILED, PACKAGE_KEY, TAIL_FROM
from lagwatch.functions import day_lag
from lagwatch.plans.quality import resolved_packages

_KEY = list(PACKAGE_KEY)


def outcome_chances_by_age(logistics: DataFrame, as_of: dt.date = dt.date(2026, 8, 10)) -> DataFrame:
    """Per stage, market and day since it: how packages have ended by then, and the chance that an open one fails.

    Failure and delivery compete: a package that is delivered can't fail any
    more.  Packages still open at ``as_of`` count for the days they have been
    watched and no longer.  With S the share still open, a day adds S of the day
    before times that day's failures (or deliveries) over the packages at risk.
    Everything after the first aggregate works on one row per day.
    """
    end = F.least("fd_time", "delivered_time")
    stages = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(f"{s.lower()}_time").alias("start")) for s in ("RTS", "TTS")])
    timed = resolved_packages(logistics).select("market_code", end.alias("end"), (end == F.col("fd_time")).alias("failed"), F.inline(stages))
    lasted = timed.withColumn("day", day_lag(F.coalesce("end", F.lit(as_of)), "start")).where("day >= 0")
    by = ["stage", "market_code"]
    counts = lasted.groupBy(*by, "day").agg(
        F.count("*").alias("n"), F.count("end").alias("ended"), F.count_if(F.coalesce("failed", F.lit(False))).alias("failed")
    )
    days = counts.groupBy(*by).agg(F.sequence(F.lit(0), F.max("day")).alias("days")).select(*by, F.explode("days").alias("day"))
    every = days.join(counts, [*by, "day"], "left").fillna(0, ["n", "ended", "failed"])

    in_order = Window.partitionBy(*by).orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_now_on = in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = every.withColumn("at_risk", F.sum("n").over(from_now_on))
    every = every.withColumn("open_share", F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far))
    every = every.withColumn("before", F.lag("open_share", 1, 1.0).over(in_order))
    failing, delivering = (F.col("before") * n / F.col("at_risk") for n in (F.col("failed"), F.col("ended") - F.col("failed")))
    return every.select(
        *by,
        "day",
        "at_risk",
        F.sum(failing).over(so_far).alias("failed_share"),
        F.sum(delivering).over(so_far).alias("delivered_share"),
        "open_share",
        (F.sum(failing).over(from_now_on) / F.col("before")).alias("fails_later_share"),
    )


def daily_failures(lagged_rows: DataFrame) -> DataFrame:
    """Per market and day: packages that failed on it, and those whose failure was late.

    ``lagged_rows`` are lag rows that carry the failure time (``fd_time``).
    """
    failed = lagged_rows.where(F.col("outcome") == OUTCOME_FAILED)
    per_package = failed.groupBy(*_KEY, F.to_date("fd_time").alias("day")).agg(F.bool_or(F.col("bucket") == TAIL_FROM).alias("tail"))
    return per_package.groupBy("market_code", "day").agg(
        F.count("*").alias("fd_packages"), F.count_if("tail").alias("tail_fd_packages")
    )


def _log_of_one_more(log_score: Column) -> Column:
    """log(1 + score) from log(score), for scores too large to write down as well."""
    return F.greatest(log_score, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_score)))


def tail_early_warning(
    daily: DataFrame,
    baseline: tuple[dt.date, dt.date] = (dt.date(2026, 5, 1), dt.date(2026, 6, 30)),
    watched: tuple[dt.date, dt.date] = (dt.date(2026, 7, 1), dt.date(2026, 7, 31)),
    days_between_false_alarms: float = 365,
) -> DataFrame:
    """Alarm per market once late failures have become more common than in the baseline.

    ``daily`` has the counts of ``daily_failures``; both periods include their
    last day.  Each day multiplies one plus the score of the day before by how
    much likelier the day's late failures are with doubled odds.  While nothing
    has changed the score grows by one a day on average, so it takes at least
    ``days_between_false_alarms`` days on average to reach that number, where an
    alarm is raised and the score starts again.
    """
    calm = daily.where(F.col("day").between(*baseline)).groupBy("market_code").agg(
        F.sum("fd_packages").alias("fd"), (F.sum("tail_fd_packages") / F.sum("fd_packages")).alias("p0")
    )
    days = F.explode(F.sequence(*map(F.lit, watched))).alias("day")
    every = calm.where("fd > 0").select("market_code", "p0", days).join(daily, ["market_code", "day"], "left")
    every = every.fillna(0, ["fd_packages", "tail_fd_packages"])
    series = every.groupBy("market_code", "p0").agg(
        F.sort_array(F.collect_list(F.struct("day", "fd_packages", "tail_fd_packages"))).alias("days")
    )
    limit = math.log(days_between_false_alarms)

    def score(so_far: Column, day: Column) -> Column:
        last = F.get(so_far, F.size(so_far) - 1)
        # Nothing, or a score of zero, comes before the first day and after an alarm.
        grown = F.when(last["log_score"] < limit, _log_of_one_more(last["log_score"])).otherwise(0.0)
        now = grown + day["tail_fd_packages"] * math.log(2) - day["fd_packages"] * F.log1p("p0")
        return F.array_append(so_far, F.struct(*[day[c].alias(c) for c in ("day", "fd_packages", "tail_fd_packages")], now.alias("log_score")))

    none = F.array().cast("array<struct<day:date,fd_packages:bigint,tail_fd_packages:bigint,log_score:double>>")
    scored = series.select("market_code", F.inline(F.aggregate("days", none, score)))
    return scored.withColumn("alarm", F.col("log_score") >= limit)
