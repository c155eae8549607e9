"""History summaries over the landed notifications.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; nothing
is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermowatch.functions.ordered import drop_copies
from thermowatch.operators import history as hs
from thermowatch.plans import inputs
from thermowatch.sources import notifications as nt


def history_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute, hour and day statistics of every numeric entity attribute.

    Repeated deliveries are dropped once the rows are narrow numeric samples,
    so the copy shuffle does not carry the notification text.
    """
    attributes = nt.attribute_rows(inputs.notification_entities(spark, tables_dir))
    samples = drop_copies(hs.numeric_samples(attributes), ["seq", "pos", "attr_name"])
    return hs.history_aggregates(samples)
