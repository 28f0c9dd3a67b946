"""How many sessions are in a city at once, by sweeping over arrivals and departures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peak_occupancy(stays: DataFrame) -> DataFrame:
    """(city_ord, city, peak_sessions, peak_utc): the most sessions at one instant, and the first such instant.

    ``stays`` has session_id, city_ord, city, arrived_utc and left_utc, both of which
    belong to the stay. Stays of one session in one city may touch but not overlap; where they
    touch, the session counts once. Changes are summed for each city and instant, and running
    totals are taken inside days and then over days, so a busy city spans several tasks.
    """
    marks = F.array(
        F.struct(F.col("arrived_utc").alias("at"), F.lit(False).alias("before"), (F.col("left_utc") > F.col("arrived_utc")).alias("after")),
        F.struct(F.col("left_utc").alias("at"), (F.col("left_utc") > F.col("arrived_utc")).alias("before"), F.lit(False).alias("after")),
    )
    present = stays.select("city_ord", "city", "session_id", F.inline(marks)).groupBy("city_ord", "city", "session_id", "at")
    # Whether the session is there just before and just after the instant.
    present = present.agg(F.max("before").alias("before"), F.max("after").alias("after"))
    changes = present.groupBy("city_ord", "city", "at").agg(F.count_if(~F.col("before")).alias("come"), F.count_if(~F.col("after")).alias("go"))
    changes = changes.withColumn("day", F.to_date("at"))

    days = changes.groupBy("city_ord", "day").agg(F.sum(F.col("come") - F.col("go")).alias("net"))
    earlier_days = Window.partitionBy("city_ord").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("city_ord", "day", F.coalesce(F.sum("net").over(earlier_days), F.lit(0)).alias("start"))
    in_day = Window.partitionBy("city_ord", "day").orderBy("at")
    # Those who leave at an instant are still there at it.
    since = F.sum(F.col("come") - F.col("go")).over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + F.col("go")
    sizes = changes.withColumn("since", since).join(days, ["city_ord", "day"]).withColumn("n", F.col("start") + F.col("since"))
    peak = F.min(F.struct(-F.col("n"), "at"))
    return sizes.groupBy("city_ord", "city").agg(peak.alias("peak")).select(
        "city_ord", "city", (-F.col("peak")["col1"]).alias("peak_sessions"), F.col("peak.at").alias("peak_utc")
    )
