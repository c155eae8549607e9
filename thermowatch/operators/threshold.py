"""Band-change detector: a room gets too hot or too cold, or recovers.

Each reading falls in a band: hot at or above ``high``, cold at or below
``low``, else normal, compared in 32-bit float. A key starts in the normal
band, so a first reading can alert. A reading alerts when its band differs
from the band of the key's previous reading in order ``(ts, seq, pos)``:

- into hot: ``fire``; into cold: ``cold`` (a jump between hot and cold gives
  only these);
- hot to normal: ``fire_cleared``; cold to normal: ``cold_cleared``.

The previous band comes from ``functions.ordered.carry_where``, so a sensor that
sends a large share of all readings is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermowatch.functions.ordered import DEFAULT_SEGMENT_SECONDS, carry_where, time_segment
from thermowatch.operators.alerts import alerts_only

KEY = ["service", "service_path", "entity_id"]
ORDER = ["ts", "seq", "pos"]


def band(value: Column, low: float, high: float) -> Column:
    """``hot``, ``cold`` or ``normal`` for a float32 value (limits inclusive)."""
    hi = F.lit(high).cast("float")
    lo = F.lit(low).cast("float")
    return F.when(value >= hi, F.lit("hot")).when(value <= lo, F.lit("cold")).otherwise(
        F.lit("normal")
    )


def band_change_kind(prev_band: Column, cur_band: Column) -> Column:
    return (
        F.when(cur_band == prev_band, F.lit(None).cast("string"))
        .when(cur_band == "hot", F.lit("fire"))
        .when(cur_band == "cold", F.lit("cold"))
        .when(prev_band == "hot", F.lit("fire_cleared"))
        .when(prev_band == "cold", F.lit("cold_cleared"))
    )


def band_stretches(
    readings: DataFrame,
    low: float = 15.0,
    high: float = 60.0,
    segment_seconds: int = DEFAULT_SEGMENT_SECONDS,
) -> DataFrame:
    """Readings of a key that follow each other in one band and one time segment, as one row.

    ``ts, seq, pos`` are those of the first reading. Repeated deliveries of a reading count once.
    ``number`` counts the stretches of a key in the ``segment``.
    """
    by_key = ["segment", *reversed(KEY)]
    w = Window.partitionBy(*by_key).orderBy(*ORDER)
    banded = readings.select(
        *KEY,
        *ORDER,
        "value",
        band(F.col("value"), low, high).alias("band"),
        time_segment("ts", segment_seconds).alias("segment"),
    )
    marked = banded.withColumn("_before", F.lag(F.struct("band", *ORDER)).over(w))
    begins = F.col("_before").isNull() | (F.col("_before.band") != F.col("band"))
    again = F.coalesce(F.struct("_before.ts", "_before.seq", "_before.pos") == F.struct(*ORDER), F.lit(False))
    marked = marked.select(*banded.columns, begins.alias("begins"), again.alias("again"))
    numbered = marked.withColumn("number", F.count(F.when(F.col("begins"), 1)).over(w))
    return numbered.groupBy(*by_key, "number", "band").agg(
        *[F.max(F.when(F.col("begins"), F.col(c))).alias(c) for c in ORDER],
        F.count(F.when(~F.col("again"), 1)).alias("readings"),
        F.max("value").alias("max_value"),
        F.min("value").alias("min_value"),
        F.max("ts").alias("last_reading_at"),
    )


def with_run_start(stretches: DataFrame) -> DataFrame:
    """Add ``run_start``, the ``(ts, seq, pos)`` at which the key entered the band of a stretch.

    It is null while the key has been in the normal band from its first reading on. Only the
    first stretch of a segment can continue one from before, which is the last of its segment.
    So just the first and the last ones are brought together by key.
    """
    by_key = ["segment", *reversed(KEY)]
    w = Window.partitionBy(*by_key).orderBy("number")
    placed = stretches.withColumn("_band", F.lag("band").over(w)).withColumn("_next", F.lead("number").over(w))
    at_edge = F.col("_band").isNull() | F.col("_next").isNull()
    placed = placed.withColumn("segment", F.when(~at_edge, F.col("segment")))
    edges = Window.partitionBy(*by_key).orderBy(*ORDER)
    before = F.coalesce("_band", F.lag("band").over(edges), F.lit("normal"))
    placed = placed.withColumn("_start", F.when(F.col("band") != before, F.struct(*ORDER)))
    so_far = edges.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.withColumn("run_start", F.last("_start", ignorenulls=True).over(so_far))


def threshold_alerts(
    readings: DataFrame,
    low: float = 15.0,
    high: float = 60.0,
    segment_seconds: int = DEFAULT_SEGMENT_SECONDS,
) -> DataFrame:
    """One alert per reading whose band differs from the key's previous band.

    Columns: ``service, service_path, entity_id, ts, seq, detector, kind,
    raw_value``. Repeated deliveries of a reading may be among the readings: a
    copy follows its like, so it never changes the band.
    """
    banded = readings.select(*ORDER, *KEY, "raw_value", band(F.col("value"), low, high).alias("band"))
    before = F.coalesce(F.col("prev_band"), F.lit("normal"))
    banded = carry_where(
        banded,
        KEY,
        ORDER,
        F.col("band"),
        "prev_band",
        time_segment("ts", segment_seconds),
        keep=F.col("band") != before,
    ).withColumn("prev_band", before)
    kind = band_change_kind(F.col("prev_band"), F.col("band"))
    judged = banded.select(
        *KEY,
        "ts",
        "seq",
        F.lit("threshold").alias("detector"),
        kind.alias("kind"),
        "raw_value",
    )
    return alerts_only(judged)


EPISODE_COLUMNS = [
    *KEY,
    "kind",
    "started_at",
    "start_seq",
    "cleared_at",
    "ended_by",
    "readings",
    "peak_value",
    "last_reading_at",
    "duration_seconds",
]


def band_episodes(
    readings: DataFrame,
    low: float = 15.0,
    high: float = 60.0,
    segment_seconds: int = DEFAULT_SEGMENT_SECONDS,
) -> DataFrame:
    """One row per fire or freeze: a maximal run of a sensor's readings in the hot
    or the cold band.

    ``kind`` is ``fire`` or ``cold``, the alert that opened the run at
    ``started_at`` (reading ``start_seq``). ``cleared_at`` is the time of the
    first reading after the run and ``ended_by`` the alert it raised
    (``fire_cleared``, ``cold_cleared``, or a jump to the other band); both
    are null while the run is still open. ``peak_value`` is the highest value
    of a fire and the lowest of a freeze; ``duration_seconds`` runs from the
    start to the clearing.

    The readings are sorted once, to sum what follows each other in a band within a
    time segment. A sensor stuck in one band for a long time is thus summed on many
    tasks. Each run's end is the next run's start, carried back over the much smaller
    table of runs.
    """
    stretches = with_run_start(band_stretches(readings, low, high, segment_seconds))
    runs = (
        stretches.where(F.col("run_start").isNotNull())
        .groupBy(*KEY, "run_start")
        .agg(
            F.max("band").alias("band"),
            F.sum("readings").alias("readings"),
            F.max("max_value").alias("max_value"),
            F.min("min_value").alias("min_value"),
            F.max("last_reading_at").alias("last_reading_at"),
        )
        .select(
            *KEY,
            F.col("run_start.ts").alias("started_at"),
            F.col("run_start.seq").alias("start_seq"),
            F.col("run_start.pos").alias("start_pos"),
            "band",
            "readings",
            "max_value",
            "min_value",
            "last_reading_at",
        )
    )
    next_run = F.struct(F.col("started_at").alias("ts"), F.col("band").alias("band"))
    episodes = carry_where(
        runs,
        KEY,
        ["started_at", "start_seq", "start_pos"],
        next_run,
        "next_run",
        time_segment("started_at", segment_seconds),
        keep=F.col("band").isin("hot", "cold"),
        forward=True,
    )
    cleared_at = F.col("next_run.ts")
    duration = (F.unix_micros(cleared_at) - F.unix_micros(F.col("started_at"))) / F.lit(1e6)
    return episodes.select(
        *KEY,
        F.when(F.col("band") == "hot", F.lit("fire")).otherwise(F.lit("cold")).alias("kind"),
        "started_at",
        "start_seq",
        cleared_at.alias("cleared_at"),
        F.when(
            F.col("next_run").isNotNull(), band_change_kind(F.col("band"), F.col("next_run.band"))
        ).alias("ended_by"),
        "readings",
        F.when(F.col("band") == "hot", F.col("max_value"))
        .otherwise(F.col("min_value"))
        .alias("peak_value"),
        "last_reading_at",
        duration.alias("duration_seconds"),
    )
