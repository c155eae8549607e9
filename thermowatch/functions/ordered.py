"""Per-key ordered look-back and look-ahead that do not pile a hot key into one task.

The detectors need, for each row, a value from the previous (or next) row of
the same key in event order: the previous band, the latch of the previous
window, the next heartbeat. ``Window.partitionBy(key)`` would send every row
of a key to one task, and one sensor may carry a large share of all rows.

``carry`` splits each key's rows into fixed time segments and runs the
window per (key, segment), so a hot key is spread over many tasks. The first
rows of a segment take their value from a per-(key, segment) summary, which
holds one row per key and segment and is carried across segments with a
second, much smaller window. The join back is on the same columns the big
window is partitioned by, so it adds no shuffle of the big side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermowatch.functions.time import segment_of

DEFAULT_SEGMENT_SECONDS = 1_800


def time_segment(col: str, seconds: int = DEFAULT_SEGMENT_SECONDS) -> Column:
    """Segment index of a timestamp column (fixed-length UTC segments)."""
    return segment_of(F.col(col), seconds)


def number_segment(col: str, width: int) -> Column:
    """Segment index of a numeric column (e.g. epoch seconds)."""
    return F.floor(F.col(col) / F.lit(width))


def carry(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
    segment: Column,
    *,
    inclusive: bool = False,
    forward: bool = False,
) -> DataFrame:
    """Add column ``out``: the nearest non-null ``value`` of the same key.

    With ``forward=False`` it is the latest non-null value among rows ordered
    before this one by ``order`` (``inclusive`` also counts the row itself);
    with ``forward=True`` the earliest non-null value among rows after it.
    ``segment`` must not decrease along ``order`` within a key, e.g. the day
    of the leading time column (see ``time_segment``).
    """
    seg = "_carry_seg"
    val = "_carry_val"
    key = "_carry_key"
    # The key travels as one struct column: struct equality treats null
    # fields as equal, so keys with nulls still match in a plain equi-join.
    part = [key, seg]
    data = (
        df.withColumn(key, F.struct(*[F.col(c) for c in keys]))
        .withColumn(seg, segment)
        .withColumn(val, value)
    )
    data = data.repartition(*[F.col(c) for c in part])

    order_cols = [F.col(c) for c in order]
    if forward:
        order_cols = [c.desc_nulls_last() for c in order_cols]
    frame_end = Window.currentRow if inclusive else -1
    w = (
        Window.partitionBy(*part)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    within = data.withColumn("_carry_within", F.last(val, ignorenulls=True).over(w))

    # One row per key and segment: its last (or first) non-null value.
    order_struct = F.struct(*[F.col(c) for c in order])
    ordering = F.when(F.col(val).isNotNull(), order_struct)
    pick = F.min_by if forward else F.max_by
    summary = data.groupBy(*part).agg(pick(F.col(val), ordering).alias("_carry_edge"))
    seg_order = F.col(seg).desc() if forward else F.col(seg).asc()
    sw = (
        Window.partitionBy(key)
        .orderBy(seg_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summary = summary.select(
        *part, F.last("_carry_edge", ignorenulls=True).over(sw).alias("_carry_before")
    )

    joined = within.join(summary, part, "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.coalesce(F.col("_carry_within"), F.col("_carry_before")).alias(out),
    )


def carry_where(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
    segment: Column,
    keep: Column,
    *,
    forward: bool = False,
) -> DataFrame:
    """The rows of ``carry`` that meet ``keep``, for a ``value`` that is never null.

    ``keep`` may use ``out``. Only few rows should meet it: the others leave after one sort of
    their segment, and no summary is joined back. Just the first and the last row of each segment
    are then brought together by key, where a first row finds the last one before it.
    Identical copies of a row may stay in ``df``; all but the first find themselves before them.
    """
    seg, val, end = "_carry_seg", "_carry_val", "_carry_end"
    order_cols = [F.col(c).desc_nulls_last() if forward else F.col(c) for c in order]
    data = df.withColumn(seg, segment).withColumn(val, value)
    # The columns that differ most come first, since they decide most comparisons of the sort.
    w = Window.partitionBy(seg, *reversed(keys)).orderBy(*order_cols)
    within = data.withColumn(out, F.lag(val).over(w)).withColumn(end, F.lead(F.lit(True)).over(w).isNull())
    at_edge = F.col(out).isNull() | F.col(end)
    left = within.where(at_edge | keep).withColumn(seg, F.when(~at_edge, F.col(seg)))
    edges = Window.partitionBy(seg, *reversed(keys)).orderBy(*order_cols)
    found = left.withColumn(out, F.coalesce(out, F.lag(val).over(edges)))
    return found.where(keep).select(*df.columns, out)


def running_max(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, out: str, segment: Column
) -> DataFrame:
    """Add ``out``: the largest ``value`` among the key's rows before this one by ``order``.

    ``segment`` is as in ``carry``: each segment takes a running maximum of its own
    rows, and the maxima of earlier segments supply what came before.
    """
    key, seg, val = "_rmax_key", "_rmax_seg", "_rmax_val"
    data = (
        df.withColumn(key, F.struct(*[F.col(c) for c in keys]))
        .withColumn(seg, segment)
        .withColumn(val, value)
        .repartition(key, seg)
    )
    rows_before = Window.unboundedPreceding, -1
    w = Window.partitionBy(key, seg).orderBy(*order).rowsBetween(*rows_before)
    sw = Window.partitionBy(key).orderBy(seg).rowsBetween(*rows_before)
    summary = data.groupBy(key, seg).agg(F.max(val).alias("_edge"))
    summary = summary.select(key, seg, F.max("_edge").over(sw).alias("_before"))
    joined = data.withColumn("_within", F.max(val).over(w)).join(summary, [key, seg], "left")
    return joined.select(*[F.col(c) for c in df.columns], F.greatest("_within", "_before").alias(out))


def running_max_before(
    df: DataFrame,
    order_col: str,
    value: Column,
    out: str,
    segment_width: int = 1_000_000,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows with a smaller ``order_col``.

    The order spans the whole table (no key), so it is cut into segments of
    ``segment_width`` consecutive order values: each segment takes a running
    maximum of its own rows, and a prefix maximum over the per-segment
    maxima (one row per segment) supplies what came before it.
    """
    seg = "_rmax_seg"
    data = df.withColumn(seg, F.floor(F.col(order_col) / F.lit(segment_width))).withColumn(
        "_rmax_val", value
    )
    w = (
        Window.partitionBy(seg)
        .orderBy(F.col(order_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within = data.withColumn("_rmax_within", F.max("_rmax_val").over(w))
    per_segment = data.groupBy(seg).agg(F.max("_rmax_val").alias("_rmax_seg_max"))
    prefix_w = Window.orderBy(seg).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_segment.select(seg, F.max("_rmax_seg_max").over(prefix_w).alias("_rmax_before"))
    joined = within.join(prefix, seg, "left")
    best = F.greatest(F.col("_rmax_within"), F.col("_rmax_before"))
    return joined.select(*[F.col(c) for c in df.columns], best.alias(out))


def _has_map(data_type: T.DataType) -> bool:
    if isinstance(data_type, T.MapType):
        return True
    if isinstance(data_type, T.StructType):
        return any(_has_map(f.dataType) for f in data_type.fields)
    if isinstance(data_type, T.ArrayType):
        return _has_map(data_type.elementType)
    return False


def drop_copies(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop repeated deliveries: rows equal in ``key`` that are identical copies.

    A landed row and every row derived from it are equal in all columns to
    those of its copies, so a plain ``distinct`` removes them. It aggregates
    on hashed keys alone, where ``dropDuplicates(key)`` needs sorted
    ``first()`` buffers for string columns. Maps cannot be compared, so map
    columns take part as lists of their entries, which copies hold in the same
    order. Frames with maps further inside keep ``dropDuplicates`` on the key.
    """
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]
    flat = df.withColumns({c: F.map_entries(c) for c in maps}) if maps else df
    if _has_map(flat.schema):
        return df.dropDuplicates(list(key))
    distinct = flat.distinct()
    return distinct.withColumns({c: F.map_from_entries(c) for c in maps}) if maps else distinct
