"""Which device readings reached the broker's subscribers unchanged.

A measured reading is confirmed when the same entity is notified with an equal
value at the same time or up to ``seconds`` later. The only candidate that
matters is the next notification of that value, so both kinds of reading are put
in one order per entity and value, and each measured one looks ahead in it. This is
done in time segments, each of which also gets the notifications shortly after its end.
A sensor that repeats one value for hours costs one look per reading and not one row per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermowatch.functions.ordered import DEFAULT_SEGMENT_SECONDS
from thermowatch.functions.time import utc_hour

ENTITY = ["service", "service_path", "entity_id"]


def confirm_measures(measured: DataFrame, notified: DataFrame, seconds: int = 60) -> DataFrame:
    """All readings of both frames with ``measured`` and, for measured ones, ``confirmed``.

    Both hold ``service, service_path, entity_id, ts, value``, one row per reading.
    """

    def side(readings: DataFrame, is_measured: bool) -> DataFrame:
        # Adding zero makes -0 equal to 0.
        value = (F.col("value") + F.lit(0).cast("float")).alias("value")
        return readings.select(*ENTITY, "ts", value, F.lit(is_measured).alias("measured"))

    both = side(measured, True).unionByName(side(notified, False))
    width, time = F.lit(DEFAULT_SEGMENT_SECONDS * 1_000_000), F.unix_micros("ts")
    own = F.floor(time / width)
    # A notification can confirm measures of the segment before its own.
    first = F.when(F.col("measured"), own).otherwise(F.floor((time - seconds * 1_000_000) / width))
    dealt = both.withColumn("segment", F.explode(F.sequence(first, own)))
    # At equal times a notification comes after the measure, so that it can confirm it.
    backwards = Window.partitionBy("segment", "value", *reversed(ENTITY)).orderBy(F.desc("ts"), "measured")
    notified_at = F.last(F.when(~F.col("measured"), F.col("ts")), ignorenulls=True).over(
        backwards.rowsBetween(Window.unboundedPreceding, -1)
    )
    ahead = dealt.withColumn("notified_at", notified_at).where(F.col("segment") == own)
    in_time = F.unix_micros("notified_at") - F.unix_micros("ts") <= seconds * 1_000_000
    confirmed = F.col("measured") & F.coalesce(in_time, F.lit(False))
    return ahead.select(*ENTITY, "ts", "value", "measured", confirmed.alias("confirmed"))


def hourly_delivery(readings: DataFrame) -> DataFrame:
    """Counts per entity and UTC hour of the readings that ``confirm_measures`` gives."""
    return readings.groupBy(*ENTITY, utc_hour(F.col("ts")).alias("hour")).agg(
        F.count_if("measured").alias("n_measured"),
        F.count_if(~F.col("measured")).alias("n_notified"),
        F.count_if("confirmed").alias("n_confirmed"),
    )
