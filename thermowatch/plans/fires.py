"""Jobs about fires: incidents of whole sites, and forecasts for single sensors."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.operators import forecast, incidents
from thermowatch.operators import rise as rs
from thermowatch.operators import threshold as th
from thermowatch.plans.jobs import intake_readings, notification_intake, out_folder, write_read
from thermowatch.sources.tables import read_table


def fire_incident_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed notifications to site-wide incidents of fires that overlap in time.

    Writes ``<out>/fires`` and ``<out>/incidents``, each in place of the previous run's.
    """
    out = out_folder(spark, out_dir, "fire_incident_job")
    readings = intake_readings(notification_intake(read_table(spark, tables_dir, "notifications"), out))
    burning = incidents.fires(
        th.threshold_alerts(readings), rs.rise_alerts(rs.window_deltas(readings)), readings
    )
    burning = write_read(burning, f"{out}/fires")
    return write_read(incidents.fire_incidents(burning, readings), f"{out}/incidents")


SPLIT = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)


def fire_forecast_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    split: dt.datetime = SPLIT,
    limit: float = 60.0,
    horizon_seconds: int = 60,
) -> DataFrame:
    """Learn from readings before ``split`` which sensors will burn soon, and score those after it.

    Saves the model in ``<out>/model``, where ``PipelineModel.load`` and ``forecast.score`` find it for new
    readings, and writes ``<out>/scores``. The last readings before the split teach nothing,
    since what came of them lies beyond it.
    """
    out = out_folder(spark, out_dir, "fire_forecast_job")
    readings = intake_readings(notification_intake(read_table(spark, tables_dir, "notifications"), out))
    rows = forecast.with_features(forecast.with_outcome(readings, limit, horizon_seconds), limit, horizon_seconds)
    rows = write_read(rows, f"{out}/features")
    known = F.lit(split - dt.timedelta(seconds=horizon_seconds))
    forecast.train(rows.where(F.col("ts") < known)).write().overwrite().save(f"{out}/model")
    scored = forecast.score(rows.where(F.col("ts") >= F.lit(split)), PipelineModel.load(f"{out}/model"))
    return write_read(
        scored.select("seq", "pos", "ts", "service", "service_path", "entity_id", "value", "fired", "score"),
        f"{out}/scores",
    )
