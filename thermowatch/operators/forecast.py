"""Forecast which sensors are about to reach fire temperature.

For every reading below the limit, the model gives a probability that the same sensor
reaches the limit within the horizon. It sees how far the reading is from the limit, how fast
the sensor has warmed over its latest readings and how often it reports, never anything
later. A sensor that reports often is more likely to catch a short peak.

The look-back is short, so readings close to the end of a time segment are copied into
the next one and each segment is worked on by itself. The model is a logistic regression of
``pyspark.ml``, which trains on all readings in parallel.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermowatch.functions.ordered import DEFAULT_SEGMENT_SECONDS, carry, time_segment
from thermowatch.functions.time import segment_of

KEY = ["service", "service_path", "entity_id"]
ORDER = ["ts", "seq", "pos"]
FEATURES = ["log_gap", "log_gap_ahead", "slope", "last_slope", "log_rate"]
#: How far back features look: seconds, and readings.
LOOK_BACK_SECONDS = 60
LOOK_BACK_READINGS = 20
#: Two examples that are always learned from, so that there is a model however few fires there
#: were: one at the limit that burns, and one far from it that does not.
PRIOR = [(0.0, 0.0, 0.0, 0.0, 1.0, True), (4.0, 4.0, 0.0, 0.0, 1.0, False)]


def with_outcome(readings: DataFrame, limit: float = 60.0, horizon_seconds: int = 60) -> DataFrame:
    """Readings below ``limit`` with ``fired``: does the key reach it later, within the horizon?"""
    hot = F.col("value") >= F.lit(limit).cast("float")
    # Of readings at one time the hot ones come first, so that the others only see later ones.
    ahead = carry(
        readings.withColumn("_below", ~hot),
        KEY,
        ["ts", "_below", "seq", "pos"],
        F.when(hot, F.col("ts")),
        "_hot_at",
        time_segment("ts"),
        forward=True,
    )
    soon = F.unix_micros("_hot_at") - F.unix_micros("ts") <= horizon_seconds * 1_000_000
    rows = ahead.where("_below").withColumn("fired", F.coalesce(soon, F.lit(False)))
    return rows.drop("_below", "_hot_at")


def _log_gap(degrees: Column) -> Column:
    """Distance to the limit on a scale that is fine close to it; below 0 counts as 0."""
    return F.log1p(F.greatest(degrees, F.lit(0.0)))


def with_features(readings: DataFrame, limit: float = 60.0, horizon_seconds: int = 60) -> DataFrame:
    """Readings with ``FEATURES``, each from the reading and those before it in order."""
    own = segment_of(F.col("ts"), DEFAULT_SEGMENT_SECONDS)
    later = segment_of(F.col("ts") + F.expr(f"INTERVAL {LOOK_BACK_SECONDS} SECONDS"), DEFAULT_SEGMENT_SECONDS)
    spread = readings.withColumn("_own", own).withColumn("_segment", F.explode(F.array_distinct(F.array(own, later))))
    seconds = F.unix_micros("ts") / 1e6
    w = Window.partitionBy(*KEY, "_segment").orderBy(*ORDER).rowsBetween(-LOOK_BACK_READINGS, 0)
    point = F.struct(seconds.alias("at"), F.col("value").cast("double").alias("value"))
    seen = F.filter(F.collect_list(point).over(w), lambda p: p["at"] >= seconds - LOOK_BACK_SECONDS)
    rows = spread.withColumn("_seen", seen).where(F.col("_segment") == F.col("_own"))

    def slope(since: Column) -> Column:
        """Degrees a second since an earlier reading; times under a second count as one."""
        return (F.col("value") - since["value"]) / F.greatest(seconds - since["at"], F.lit(1.0))

    gap = F.lit(limit) - F.col("value")
    rows = rows.withColumn("slope", slope(F.element_at("_seen", 1)))
    # With a full look-back the readings cover less time than it allows.
    full = F.size("_seen") > LOOK_BACK_READINGS
    covered = F.when(full, F.greatest(seconds - F.element_at("_seen", 1)["at"], F.lit(1.0))).otherwise(LOOK_BACK_SECONDS)
    return rows.withColumns(
        {
            "log_gap": _log_gap(gap),
            "log_gap_ahead": _log_gap(gap - horizon_seconds * F.col("slope")),
            "last_slope": slope(F.element_at("_seen", F.greatest(F.lit(-3), -F.size("_seen")))),
            "log_rate": F.log(F.size("_seen") * 60 / covered),
        }
    ).drop("_own", "_segment", "_seen")


def train(examples: DataFrame) -> PipelineModel:
    """Fit the model to rows with ``FEATURES`` and ``fired``, and to ``PRIOR``."""
    prior = examples.sparkSession.createDataFrame(PRIOR, [*FEATURES, "fired"])
    labelled = examples.select(*FEATURES, "fired").union(prior).withColumn("_label", F.col("fired").cast("double"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    regression = LogisticRegression(
        featuresCol="_features", labelCol="_label", probabilityCol="_probability",
        rawPredictionCol="_raw", predictionCol="_predicted", regParam=1e-4, maxIter=50,
    )
    model = regression.fit(vectors.transform(labelled))
    return PipelineModel(stages=[vectors, model])


def score(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score``, the probability of fire within the horizon, to rows with ``FEATURES``."""
    scored = model.transform(rows).withColumn("score", vector_to_array("_probability")[1])
    return scored.drop("_features", "_raw", "_probability", "_predicted")
