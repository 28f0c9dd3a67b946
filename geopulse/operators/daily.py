"""What happens in each city from day to day: unusual days, and users of any period from stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: log2 of the registers of a user summary: a standard error of 0.6 %. Summaries of few users are small and nearly exact.
SUMMARY_BITS = 15


def gapless_days(daily: DataFrame, key: str, day: str, count: str) -> DataFrame:
    """``daily``, one row for each key and day, with rows of count 0 for the days between that have none."""
    following = F.lead(day).over(Window.partitionBy(key).orderBy(day))
    upto = daily.select(key, count, F.col(day).alias("_from"), F.coalesce(F.date_sub(following, 1), F.col(day)).alias("_to"))
    return upto.select(key, count, F.posexplode(F.sequence("_from", "_to")).alias("_gap", day)).select(
        key, day, F.when(F.col("_gap") == 0, F.col(count)).otherwise(F.lit(0)).cast("long").alias(count)
    )


def unusual_days(checkins: DataFrame, times: float = 5.0) -> DataFrame:
    """Days on which a city had far more or fewer check-ins than is usual there for that weekday.

    ``checkins`` has city_ord and local_date, without NULLs. Days without check-ins
    count from a city's first day to its last. ``usual`` is the median of the city's
    counts on that weekday and ``spread`` the median distance from it, so single odd
    days hardly move either. A day is unusual if it is more than ``times`` spreads
    away; a spread below 1 counts as 1.
    """
    daily = checkins.groupBy("city_ord", "local_date").agg(F.count("*").alias("n_checkins"))
    alike = Window.partitionBy("city_ord", F.weekday("local_date"))
    away = F.abs(F.col("n_checkins") - F.col("usual"))
    return (
        gapless_days(daily, "city_ord", "local_date", "n_checkins")
        .withColumn("usual", F.median("n_checkins").over(alike))
        .withColumn("spread", F.median(away).over(alike))
        .where(away > F.lit(times) * F.greatest("spread", F.lit(1.0)))
    )


def daily_user_summaries(checkins: DataFrame) -> DataFrame:
    """(city_ord, local_date, n_checkins, users): for each city and day, its rows and a mergeable summary of its users."""
    users = F.hll_sketch_agg(F.xxhash64("user_id"), F.lit(SUMMARY_BITS))
    return checkins.groupBy("city_ord", "local_date").agg(F.count("*").alias("n_checkins"), users.alias("users"))


def users_of(summaries: DataFrame, *by: str) -> DataFrame:
    """(by..., approx_users): distinct users over all given summaries for each ``by``, or over all.

    Filter the summaries by day and city first, to ask for any period and any set of cities.
    """
    return summaries.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"))


def trailing_users(summaries: DataFrame, days: int = 28) -> DataFrame:
    """(city_ord, local_date, n_checkins, approx_users): distinct users of each city over the ``days`` up to each of its days.

    The calendar is cut into blocks of ``days``. Every period ends in one block and begins in the
    block before, so it is the union of two running unions: from the start of its own block up to
    its day, and from its first day to the end of the earlier block. So a summary is merged
    twice, however long the period is.
    """
    number = F.unix_date("local_date")
    placed = summaries.withColumn("block", F.floor(number / days)).withColumn("place", F.pmod(number, F.lit(days)))
    block = Window.partitionBy("city_ord", "block")
    running = placed.select(
        "city_ord", "block", "place", "local_date", "n_checkins",
        F.hll_union_agg("users").over(block.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)).alias("since_start"),
    )
    # An earlier block's rest from `place` on also serves periods that begin on the empty days before it.
    rest = placed.select(
        "city_ord",
        (F.col("block") + 1).alias("block"),
        F.coalesce(F.lag("place").over(block.orderBy("place")), F.lit(-1)).alias("after"),
        F.col("place").alias("upto"),
        F.hll_union_agg("users").over(block.orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, 0)).alias("to_end"),
    )
    r, e = running.alias("r"), rest.alias("e")
    begins = F.col("r.place") + 1
    fits = (F.col("r.city_ord") == F.col("e.city_ord")) & (F.col("r.block") == F.col("e.block"))
    both = r.join(e, fits & (begins > F.col("e.after")) & (begins <= F.col("e.upto")), "left")
    users = F.coalesce(F.hll_union("since_start", "to_end"), F.col("since_start"))
    return both.select("r.city_ord", "r.local_date", "r.n_checkins", F.hll_sketch_estimate(users).alias("approx_users"))
