"""Shared steps of the corpus operators: reading, saving and wrapping tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.session import new_run_dir

#: The characters that separate words: space, and tab to carriage return.
SPACES = r"\x20\x09-\x0D"
#: Spark's setting that removes the shuffle files of a query once it has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Cuts the lineage: what follows reads the files, so a lost executor costs a
    reread and not the work that made the rows. The shuffle files behind the
    table are of no more use then, so Spark removes them at once.
    """
    path = new_run_dir(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP)
    conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed_row(df: DataFrame):
    """All columns of ``df`` as one struct, so that no helper column can clash."""
    return F.struct(*[df[f"`{c}`"] for c in df.columns])
