"""Silence detector: a sensor stops reporting, and later comes back.

Arrival clock (as the alerting service works): there is no timer. Each
arrival of any sensor in a tenant checks every known sensor of that tenant.
For a heartbeat ``h`` of a key and the key's next heartbeat ``n``, let ``a``
be the first heartbeat of any key in the tenant with
``sec(a) > sec(h) + timeout`` (whole epoch seconds, truncated). If ``a``
exists and precedes ``n`` in order ``(ts, seq, pos)``, or there is no ``n``,
the key times out at ``a`` and recovers at ``n``. A key cannot report its
own silence, and a key never seen is not watched.

Finding ``a`` is a forward as-of lookup over all arrivals of the tenant.
It is computed without pairing heartbeats with arrivals:

1. arrivals are reduced to the first heartbeat per tenant and second;
2. each such second ``s`` owns the interval ``(previous second, s]``, so the
   answer for target second ``t = sec(h) + timeout + 1`` is the arrival
   whose interval contains ``t``;
3. only heartbeats whose next one is late or missing are joined with the
   intervals, which end where no deadline can lie any more: on the exact second,
   or on buckets of seconds for long timeouts.

Every step is a shuffle on bounded keys; no group holds more than one
tenant's arrivals of one bucket.

Deadline clock: the key times out at second ``sec(h) + timeout + 1`` when its
next heartbeat comes that late or never, provided the data reaches that
second; keyed timers in a stream compute the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermowatch.functions.messages import TEMPLATES
from thermowatch.functions.ordered import (
    DEFAULT_SEGMENT_SECONDS,
    carry_where,
    number_segment,
    time_segment,
)

TENANT = ["service", "service_path"]
KEY = ["service", "service_path", "entity_id"]
ORDER = ["ts", "seq", "pos"]
DEFAULT_BUCKET_SECONDS = 1


def last_heartbeats(
    heartbeats: DataFrame, timeout: int, segment_seconds: int = DEFAULT_SEGMENT_SECONDS
) -> DataFrame:
    """Heartbeats that no other of their key follows within ``timeout`` whole seconds.

    Adds ``next``: the key's next heartbeat ``(ts, seq, pos, sec)``, null if there is none.
    Of identical copies of a heartbeat only one can be the last.
    """
    nxt = F.struct("ts", "seq", "pos", "sec")
    return carry_where(
        heartbeats,
        KEY,
        ORDER,
        nxt,
        "next",
        time_segment("ts", segment_seconds),
        keep=F.col("next").isNull() | (F.col("next.sec") > F.col("sec") + timeout),
        forward=True,
    )


def arrival_intervals(
    heartbeats: DataFrame,
    timeout: int,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    segment_seconds: int = DEFAULT_SEGMENT_SECONDS,
) -> DataFrame:
    """First arrival per tenant and second, with the target seconds it answers.

    Columns: ``service, service_path, bucket, lo, hi, first`` where
    ``first`` is ``(ts, seq, pos)`` of the first heartbeat after second ``lo``
    and every target second in ``[lo, hi]`` resolves to it.
    """
    firsts = heartbeats.groupBy(*TENANT, "sec").agg(
        F.min(F.struct("ts", "seq", "pos")).alias("first")
    )
    with_prev = carry_where(
        firsts,
        TENANT,
        ["sec"],
        F.col("sec"),
        "prev_sec",
        number_segment("sec", segment_seconds),
        keep=F.lit(True),
    )
    # No deadline lies further from the arrival before than the timeout and a second.
    lo = F.coalesce(F.col("prev_sec") + 1, F.col("sec"))
    hi = F.least(F.col("sec"), lo + timeout)
    intervals = with_prev.select(*TENANT, lo.alias("lo"), hi.alias("hi"), "first")
    b = F.lit(bucket_seconds)
    buckets = F.sequence(F.floor(F.col("lo") / b), F.floor(F.col("hi") / b))
    return intervals.withColumn("bucket", F.explode(buckets))


def timeout_episodes(
    heartbeats: DataFrame,
    timeout: int = 10,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    segment_seconds: int = DEFAULT_SEGMENT_SECONDS,
) -> DataFrame:
    """One row per silence noticed on the arrival clock.

    Columns: ``service, service_path, entity_id, last_ts, last_sec`` (the
    heartbeat before the silence), ``noticed`` (``(ts, seq, pos)`` of the
    arrival that noticed it) and ``next`` (the key's next heartbeat, null if
    none).
    """
    # A heartbeat followed by another in time can't be the last before a silence.
    hb = last_heartbeats(heartbeats, timeout, segment_seconds)
    hb = hb.withColumn("target", F.col("sec") + F.lit(timeout + 1))
    hb = hb.withColumn("bucket", F.floor(F.col("target") / F.lit(bucket_seconds)))
    intervals = arrival_intervals(heartbeats, timeout, bucket_seconds, segment_seconds)
    joined = hb.join(intervals, [*TENANT, "bucket"], "inner").where(
        F.col("target").between(F.col("lo"), F.col("hi"))
    )
    noticed = F.col("first")
    nxt = F.struct(F.col("next.ts"), F.col("next.seq"), F.col("next.pos"))
    fires = F.col("next").isNull() | (noticed < nxt)
    return joined.where(fires).select(
        *KEY,
        F.col("ts").alias("last_ts"),
        F.col("sec").alias("last_sec"),
        noticed.alias("noticed"),
        F.col("next"),
    )


def _episode_alerts(episodes: DataFrame, noticed_ts: Column, noticed_seq: Column) -> DataFrame:
    def alert(ts: Column, seq: Column, kind: str) -> Column:
        return F.struct(
            ts.alias("ts"), seq.alias("seq"), F.lit("timeout").alias("detector"), F.lit(kind).alias("kind")
        )

    silent = alert(noticed_ts, noticed_seq, "timeout")
    back = alert(F.col("next.ts"), F.col("next.seq"), "recovered")
    # Both alerts of an episode come from one row, so that the episodes are found once.
    both = F.when(F.col("next").isNotNull(), F.array(silent, back)).otherwise(F.array(silent))
    return episodes.select(*KEY, F.inline(both))


def timeout_alerts(
    heartbeats: DataFrame,
    timeout: int = 10,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    segment_seconds: int = DEFAULT_SEGMENT_SECONDS,
) -> DataFrame:
    """Timeout and recovery alerts on the arrival clock.

    Columns: ``service, service_path, entity_id, ts, seq, detector, kind``;
    ``ts`` and ``seq`` are those of the arrival that caused the alert.
    """
    episodes = timeout_episodes(heartbeats, timeout, bucket_seconds, segment_seconds)
    return _episode_alerts(episodes, F.col("noticed.ts"), F.col("noticed.seq"))


def sensor_downtime(
    heartbeats: DataFrame,
    timeout: int = 10,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    segment_seconds: int = DEFAULT_SEGMENT_SECONDS,
) -> DataFrame:
    """Each silence: last heartbeat, when it was noticed, when the sensor returned."""
    episodes = timeout_episodes(heartbeats, timeout, bucket_seconds, segment_seconds)
    return episodes.select(
        *KEY,
        "last_ts",
        F.col("noticed.ts").alias("noticed_at"),
        F.col("next.ts").alias("recovered_at"),
        (F.col("next.sec") - F.col("last_sec")).alias("silent_seconds"),
    )


def timeout_alerts_deadline(
    heartbeats: DataFrame,
    timeout: int = 10,
    segment_seconds: int = DEFAULT_SEGMENT_SECONDS,
    last_sec: int | None = None,
) -> DataFrame:
    """Timeout alerts on a per-key deadline, without waiting for other sensors.

    A key times out at second ``d = sec(h) + timeout + 1`` (``seq`` null)
    when its next heartbeat comes at or after ``d``, or never comes and the
    input reaches second ``d``; it recovers at the next heartbeat. The input ends at
    ``last_sec``, or else at its last heartbeat.
    """
    hb = last_heartbeats(heartbeats, timeout, segment_seconds)
    last_sec = heartbeats.select(F.max("sec")).scalar() if last_sec is None else F.lit(last_sec)
    deadline = F.col("sec") + F.lit(timeout + 1)
    fires = F.col("next").isNotNull() | (deadline <= last_sec)
    episodes = hb.where(fires).withColumn("deadline", deadline)
    return _episode_alerts(
        episodes,
        F.timestamp_seconds(F.col("deadline")),
        F.lit(None).cast("bigint"),
    ).drop("detector")


def last_seen(heartbeats: DataFrame) -> DataFrame:
    """Latest arrival of each key, in whole seconds, and its heartbeat count."""
    return heartbeats.groupBy(*KEY).agg(
        F.max("sec").alias("last_sec"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_heartbeats"),
    )


def timeout_digest(alerts: DataFrame) -> DataFrame:
    """All timeout and recovery lines caused by one arrival, as one message.

    Lines are ``<entity_id>: <template>``, sorted by entity id then text and
    joined by newlines. Columns: ``service, service_path, ts, seq, message,
    n_lines, n_timeouts, n_recovered``.
    """
    text = F.when(F.col("kind") == "timeout", F.lit(TEMPLATES["timeout"])).otherwise(
        F.lit(TEMPLATES["recovered"])
    )
    line = F.concat(F.col("entity_id"), F.lit(": "), text)
    grouped = alerts.groupBy(*TENANT, "ts", "seq").agg(
        F.array_sort(F.collect_list(F.struct(F.col("entity_id"), line.alias("line")))).alias(
            "lines"
        ),
        F.sum(F.when(F.col("kind") == "timeout", 1).otherwise(0)).cast("int").alias("n_timeouts"),
        F.sum(F.when(F.col("kind") == "recovered", 1).otherwise(0))
        .cast("int")
        .alias("n_recovered"),
    )
    return grouped.select(
        *TENANT,
        "ts",
        "seq",
        F.array_join(F.transform("lines", lambda x: x["line"]), "\n").alias("message"),
        F.size("lines").cast("int").alias("n_lines"),
        "n_timeouts",
        "n_recovered",
    )
