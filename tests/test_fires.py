"""Incidents against a walk through all fires, and forecasts against readings held back."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from thermowatch.operators import forecast, incidents
from thermowatch.plans import fires, fires_sql

START = dt.datetime(2026, 3, 2)


def _at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def test_incident_job_matches_reference_and_replaces_its_last_run(spark, medium_dir, scratch_dir):
    for _ in range(2):
        found = fires.fire_incident_job(spark, medium_dir, scratch_dir)
        assert assert_same_rows(found, medium_dir, fires_sql.FIRE_INCIDENTS_SQL) > 0


def test_incidents_cross_segment_borders(spark):
    rng = random.Random(11)
    rows = []
    for tenant, gap in (("dense", 300), ("sparse", 4000)):
        at = 0
        for i in range(150):
            at += rng.choice([0, 1, rng.randint(1, gap)])
            rows.append((tenant, "/", f"R{i % 7}", rng.choice(["fire", "rising"]), at, at + rng.choice([0, 1, 1, 60, 60, 200, 200, 200, 4000])))
    rows = list({r[:5]: r for r in rows}.values())
    # One that ends exactly where the next begins, hours later, and one that starts a second too late.
    rows += [("edge", "/", "A", "fire", 0, 9000), ("edge", "/", "B", "fire", 9000, 9000), ("edge", "/", "C", "fire", 9001, 9001)]
    want = {}
    for tenant in {r[0] for r in rows}:
        end = None
        for r in sorted((r for r in rows if r[0] == tenant), key=lambda r: r[4:]):
            if end is None or r[4] > end:
                start, end = r[4], r[5]
            end = max(end, r[5])
            want.setdefault((tenant, start), []).append(r)
    burning = [(*r[:4], _at(r[4]), _at(r[5])) for r in rows]
    schema = "service string, service_path string, entity_id string, kind string, started_at timestamp, ended_at timestamp"
    readings = [(t, "/", f"R{k}", _at(s), float(s % 97 + k)) for t in ("dense", "sparse") for s in range(0, 40_000, 60) for k in range(7)]
    table = spark.createDataFrame(readings, "service string, service_path string, entity_id string, ts timestamp, value float")
    found = incidents.fire_incidents(spark.createDataFrame(burning, schema), table).collect()
    assert len(found) == len(want) and len(want) > 20
    for r in found:
        own = want[(r.service, int((r.started_at - START).total_seconds()))]
        end, names = _at(max(x[5] for x in own)), {x[2] for x in own}
        inside = [v for t, _, e, ts, v in readings if t == r.service and e in names and r.started_at <= ts <= end]
        first = min((x[4], x[2]) for x in own)[1]
        expected = (end, first, len(own), len(names), max(inside, default=None))
        assert (r.ended_at, r.first_entity_id, r.n_fires, r.n_entities, r.peak) == expected


def _readings(spark, rows):
    schema = "service string, service_path string, entity_id string, ts timestamp, seq long, pos int, value float"
    return spark.createDataFrame([("s", "/", e, _at(t), k, 0, v) for k, (e, t, v) in enumerate(rows)], schema)


def test_outcomes_look_ahead_and_features_do_not(spark):
    rng = random.Random(12)
    # Invented readings, some at equal times, around the border of a half-hour segment.
    times = sorted(1800 + rng.choice([0, 7.5, 1]) * rng.randint(-40, 40) for _ in range(250))
    rows = [(rng.choice("ab"), t, rng.choice([10.0, 40.0, 59.5, 60.0, 75.0])) for t in times]
    found = forecast.with_outcome(_readings(spark, rows)).collect()
    assert len(found) == sum(v < 60 for _, _, v in rows)
    for r in found:
        t = rows[r.seq][1]
        assert r.fired == any(e == r.entity_id and v >= 60 and t < u <= t + 60 for e, u, v in rows)
    changed = [(e, t, v if k <= 120 else 99.0) for k, (e, t, v) in enumerate(rows)]
    before, after = (
        {r.seq: [r[c] for c in forecast.FEATURES] for r in forecast.with_features(_readings(spark, x)).collect()}
        for x in (rows, changed)
    )
    assert len(before) == len(rows) and all(before[k] == after[k] for k in range(121))


def test_forecast_ranks_fires_first_and_keeps_its_model(spark, scratch_dir):
    # Made-up rooms: in half of them the temperature climbs past 60, in the others it stays.
    rng = random.Random(13)
    rows = []
    for room in range(60):
        value = 20.0
        for t in range(0, 1200, 5):
            value += (2.5 if t > 900 and room % 2 else 0) + rng.gauss(0, 0.3)
            rows.append((f"R{room}", t + 3000 * room, value))
    table = forecast.with_features(forecast.with_outcome(_readings(spark, rows)))
    known = F.substring("entity_id", 2, 9).cast("int") < 30
    forecast.train(table.where(known)).write().overwrite().save(scratch_dir)
    scored = forecast.score(table.where(~known), PipelineModel.load(scratch_dir)).collect()
    hit, miss = ([r.score for r in scored if r.fired == x] for x in (True, False))
    assert hit and sum(a > b for a in hit for b in miss) > 0.95 * len(hit) * len(miss)
    for few in (table.limit(0), table.where("not fired").limit(3)):
        scores = [r.score for r in forecast.score(table.limit(50), forecast.train(few)).collect()]
        assert len(scores) == 50 and all(0 <= s <= 1 for s in scores)


def test_forecast_job_scores_every_later_reading(spark, medium_dir, scratch_dir):
    scored = fires.fire_forecast_job(spark, medium_dir, scratch_dir)
    n = scored.where("score between 0 and 1 and value < 60").count()
    intake = spark.read.parquet(f"{scratch_dir}/intake").where("reason is null and pos is not null and value < 60")
    assert n == scored.count() == intake.where(F.col("ts") >= F.lit(fires.SPLIT)).count() > 0
