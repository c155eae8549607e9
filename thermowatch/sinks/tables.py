"""Idempotent table writers.

``append_new`` appends only rows whose key is not in the table yet, so a job
can be rerun, or fed input in slices, without leaving copies. When the table
is partitioned, only the partitions the new rows fall in are read to find
existing keys.

``VersionedTable`` keeps a table that is replaced as a whole (current
state) as numbered versions plus a commit log: a version becomes visible
only once its commit row is written, so a failed or repeated write never
leaves a half-written or doubled table behind, and nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_if_exists(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | str | None = None
) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet.

    With ``schema``, partition columns keep their type, whatever their values look like.
    """
    reader = spark.read.format(fmt)
    try:
        return (reader.schema(schema) if schema else reader).load(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _matching(rows: DataFrame, others: DataFrame, cols: Sequence[str], how: str) -> DataFrame:
    """Join on equal ``cols``, where null equals null."""
    others = others.select(*[F.col(c).alias(f"_other_{c}") for c in cols])
    same = [F.col(c).eqNullSafe(F.col(f"_other_{c}")) for c in cols]
    return rows.join(others, reduce(and_, same), how)


def _in_partitions_of(existing: DataFrame, rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of ``existing`` in the partitions that ``rows`` fall in.

    Spark skips the other partitions, which it can only do for plain equality. The few
    partitions of a null are therefore read in any case.
    """
    without = reduce(or_, [F.col(c).isNull() for c in cols])
    # One row for each folder that this write puts files in, so it is small enough to broadcast.
    touched = rows.select(*cols).where(~without).distinct()
    return existing.join(F.broadcast(touched), list(cols), "left_semi").unionByName(existing.where(without))


def _writer(df: DataFrame, mode: str, partition_cols: Sequence[str] | None) -> DataFrameWriter:
    """A writer that leaves few files in each partition of the table.

    Rows are brought together by partition first; adaptive execution splits large ones.
    """
    if not partition_cols:
        return df.write.mode(mode)
    together = df.hint("rebalance", *[F.col(c) for c in partition_cols])
    return together.write.mode(mode).partitionBy(*partition_cols)


def append_new(
    df: DataFrame,
    path: str,
    key_cols: Sequence[str],
    partition_cols: Sequence[str] | None = None,
) -> None:
    """Append rows of ``df`` whose key is not yet stored at ``path``."""
    rows = df.dropDuplicates(list(key_cols))
    existing = read_if_exists(df.sparkSession, path, schema=df.schema)
    if existing is not None:
        if partition_cols:
            existing = _in_partitions_of(existing, rows, partition_cols)
        rows = _matching(rows, existing.select(*key_cols), key_cols, "left_anti")
    _writer(rows, "append", partition_cols).parquet(path)


def overwrite(df: DataFrame, path: str, partition_cols: Sequence[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df``."""
    _writer(df, "overwrite", partition_cols).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Replace only the partitions ``df`` has rows for; others stay."""
    writer = _writer(df, "overwrite", partition_cols)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)


class VersionedTable:
    """A table replaced as a whole, kept as committed versions under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.commits = f"{self.path}/_commits"

    def latest_version(self) -> str | None:
        log = read_if_exists(self.spark, self.commits)
        if log is None:
            return None
        row = log.agg(F.max("version").alias("v")).first()
        return row["v"] if row else None

    def read(self) -> DataFrame | None:
        version = self.latest_version()
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.path}/versions/{version}")

    def write(self, df: DataFrame) -> str:
        """Write ``df`` as a new version and commit it; returns the version id."""
        previous = self.latest_version()
        number = 0 if previous is None else int(previous.split("-")[0]) + 1
        version = f"{number:012d}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(f"{self.path}/versions/{version}")
        commit = self.spark.createDataFrame(
            [(version,)], "version string"
        ).withColumn("committed_at", F.current_timestamp())
        commit.write.mode("append").parquet(self.commits)
        return version
