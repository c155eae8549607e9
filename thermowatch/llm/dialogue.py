"""Render conversations once from the view of every participant.

In a participant's view, their own turns are the assistant's, to be learned, and
everyone else is a user who is addressed by name. System turns stay what they
are and don't make a participant, nor do turns without a role.

The rendering comes as one row per turn and view. A view's segments, in the order
of ``start``, make up its text; no conversation is ever gathered in one place.
Null texts count as empty, and a marker inside a text is broken up. Rows without a
conversation id belong to none and are left out. Turns without a number come last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns that one task orders at once.
TURNS = 1000
END = "<|end|>\n"


def _as_assistant(text: Column) -> Column:
    return F.concat(F.lit("<|assistant|>\n"), text, F.lit(END))


def _as_other(role: Column, text: Column) -> Column:
    named = F.concat(F.lit("<|user|>\n"), F.coalesce(role, F.lit("unknown")), F.lit(": "), text, F.lit(END))
    system = F.concat(F.lit("<|system|>\n"), text, F.lit(END))
    return F.when(role == "system", system).otherwise(named)


def rotate(conversations: DataFrame) -> DataFrame:
    """conv_id, speaker, turn, role, segment, start (in characters) and learned."""
    clean = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|", "< |")
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long").alias("turn"),
        F.regexp_replace(F.col("role"), r"<\|", "< |").alias("role"),
        clean.alias("text"),
    )
    # Numbered turns come in blocks, the others in a last one.
    last = F.lit(2**62)
    turns = turns.withColumn("block", F.coalesce(F.floor(F.col("turn") / TURNS), last))

    chars = turns.groupBy("conv_id", "block", "role").agg(
        F.sum(F.length(_as_other(F.col("role"), F.col("text")))).alias("as_other"),
        F.sum(F.length(_as_assistant(F.col("text")))).alias("as_assistant"),
    )
    speakers = (
        chars.where("role is not null and role <> 'system'")
        .select("conv_id", F.col("role").alias("speaker"))
        .distinct()
    )
    own = F.when(F.col("role") == F.col("speaker"), F.col("as_assistant")).otherwise(F.col("as_other"))
    earlier = Window.partitionBy("conv_id", "speaker").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    views = (
        chars.join(speakers, "conv_id")
        .groupBy("conv_id", "speaker", "block")
        .agg(F.sum(own).alias("chars"))
        .select(
            "conv_id", "speaker", "block", F.coalesce(F.sum("chars").over(earlier), F.lit(0)).alias("base")
        )
    )

    learned = F.coalesce(F.col("role") == F.col("speaker"), F.lit(False))
    segment = F.when(learned, _as_assistant(F.col("text"))).otherwise(
        _as_other(F.col("role"), F.col("text"))
    )
    before = (
        Window.partitionBy("conv_id", "block", "speaker")
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.col("base") + F.coalesce(F.sum(F.length(segment)).over(before), F.lit(0))
    return turns.join(views, ["conv_id", "block"]).select(
        "conv_id", "speaker", "turn", "role", segment.alias("segment"), start.alias("start"), learned.alias("learned")
    )
