"""Taxi jobs against reference SQL, zone geometry edge cases, and storage round trips."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemill.plans import taxi as X
from tidemill.plans import taxi_sql as Q
from tidemill.sources.tables import read_table

from .conftest import assert_same_rows, duck, rows_of_spark

CASES = [
    ("trip_parse", X.trip_parse_job, Q.TRIP_PARSE_SQL),
    ("trip_bad_rows", X.trip_bad_rows_job, Q.TRIP_BAD_ROWS_SQL),
    ("trip_clean", X.trip_clean_job, Q.TRIP_CLEAN_SQL),
    ("geojson_features", X.geojson_features_job, Q.GEOJSON_FEATURES_SQL),
    ("zone_priority", X.zone_priority_job, Q.ZONE_PRIORITY_SQL),
    ("zone_lookup", X.zone_lookup_job, Q.ZONE_LOOKUP_SQL),
    ("trip_idle_gaps", X.trip_idle_gaps_job, Q.TRIP_IDLE_GAPS_SQL),
    ("zone_idle_time", X.zone_idle_time_job, Q.ZONE_IDLE_TIME_SQL),
    ("driver_trip_ranks", X.driver_trip_ranks_job, Q.DRIVER_TRIP_RANKS_SQL),
    ("zone_hourly_demand", X.zone_hourly_demand_job, Q.ZONE_HOURLY_DEMAND_SQL),
    ("bucketed_trip_table", X.bucketed_trip_table_job, Q.BUCKETED_TRIP_TABLE_SQL),
    ("custom_mean_aggregate", X.custom_mean_aggregate_job, Q.CUSTOM_MEAN_AGGREGATE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_every_row_is_parsed_or_quarantined(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "trip_records.parquet"))
    assert X.parse_trips(raw).count() + X.bad_trip_rows(raw).count() == raw.count()


def _raw(spark, rows):
    cols = X.RAW_COLUMNS
    full = [dict(zip(cols, ["m", "L", "v", "1", None, None, "1", "60", "1", None, None, None, None])) | r for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], X.RAW_SCHEMA)


def test_time_rules_and_causes(spark):
    raw = _raw(spark, [
        {"pickup_datetime": "2026/1/5 9:12", "dropoff_datetime": "2026/01/05 09:40:33"},
        {"pickup_datetime": "2026-01-05 9:12"},
        {"pickup_datetime": "2026/2/30 9:12"},
        {"pickup_datetime": "", "dropoff_datetime": None, "pickup_longitude": "n/a"},
        {"pickup_longitude": "0", "pickup_latitude": "NULL"},
    ])
    good = X.parse_trips(raw).collect()
    assert [(g.pickup_time, g.dropoff_time) for g in good] == [
        (dt.datetime(2026, 1, 5, 9, 12), dt.datetime(2026, 1, 5, 9, 40))]
    causes = sorted(r.cause for r in X.bad_trip_rows(raw).collect())
    assert causes == ["pickup_datetime", "pickup_datetime", "pickup_latitude", "pickup_longitude"]


def test_clean_keeps_just_under_four_hours(spark):
    t0 = dt.datetime(2026, 1, 1, 10, 0)
    rows = [("L", t0, t0 + dt.timedelta(seconds=s), 1.0, 1.0, 1.0, 1.0) for s in
            (14340, 14400, -3540, -3600, 0)] + [("L", t0, t0, 0.0, 1.0, 1.0, 1.0)]
    trips = spark.createDataFrame(rows, "license string, pickup_time timestamp, dropoff_time timestamp, "
                                        "pickup_x double, pickup_y double, dropoff_x double, dropoff_y double")
    kept = sorted(int((r.dropoff_time - r.pickup_time).total_seconds()) for r in X.clean_trips(trips).collect())
    assert kept == [-3540, 0, 14340]


def _zones(spark):
    square = [[[0, 0], [10, 0], [10, 10], [0, 10], [0, 0]], [[4, 4], [6, 4], [6, 6], [4, 6], [4, 4]]]
    triangle = [[[0, 0], [5, 0], [0, 5], [0, 0]]]
    rows = [
        ("big", json.dumps({"boroughCode": 2, "borough": "Big"}), json.dumps({"type": "Polygon", "coordinates": square})),
        ("tri", json.dumps({"boroughCode": 1, "borough": "Tri"}), json.dumps({"type": "Polygon", "coordinates": triangle})),
        (None, json.dumps({"boroughCode": 3, "borough": "Far"}),
         json.dumps({"type": "Polygon", "coordinates": [[[[20, 20], [30, 20], [30, 30], [20, 20]]]]})),
    ]
    return spark.createDataFrame(rows, "feature_id string, properties string, geometry string")


def test_zone_lookup_edges_holes_and_overlap(spark):
    zones = X.zone_priority(X.geojson_features(_zones(spark)))
    pts = spark.createDataFrame(
        [(1.0, 1.0), (8.0, 8.0), (5.0, 5.0), (4.0, 5.0), (10.0, 5.0), (50.0, 50.0), (25.0, 22.0)],
        "dropoff_x double, dropoff_y double")
    got = {(r.dropoff_x, r.dropoff_y): r.dropoff_borough for r in X.zone_lookup(pts, zones).collect()}
    assert got == {(1.0, 1.0): "Tri", (8.0, 8.0): "Big", (5.0, 5.0): "NA", (4.0, 5.0): "NA",
                   (10.0, 5.0): "NA", (50.0, 50.0): "NA", (25.0, 22.0): "Far"}
    areas = {r.feature_id: round(r.area, 9) for r in zones.collect()}
    assert areas["big"] == 96.0 and areas["tri"] == 12.5


def contains(polygons, x, y):
    """Brute force over all edges; a point on an edge is outside."""
    def on(e):
        (ax, ay), (bx, by) = e
        return ((bx - ax) * (y - ay) == (by - ay) * (x - ax) and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by))

    def inside(ring):
        edges = list(zip(ring, ring[1:] + ring[:1]))
        if any(map(on, edges)):
            return None
        return sum((a[1] > y) != (b[1] > y) and x < (b[0] - a[0]) * (y - a[1]) / (b[1] - a[1]) + a[0] for a, b in edges) % 2 == 1

    return any(inside(p[0]) is True and all(inside(h) is False for h in p[1:]) for p in polygons)


def test_grid_agrees_with_testing_every_zone(spark):
    # Made-up stars with holes, over each other and down to the size of a cell, and points on their corners and edges.
    r = np.random.default_rng(8)
    zones = []
    for k in range(12):
        size, n = 10.0 ** r.uniform(-1, 1), int(r.integers(3, 60))
        angle, far = np.sort(r.uniform(0, 2 * np.pi, n)), size * r.uniform(0.3, 1, n)
        cx, cy = r.uniform(0, 20, 2)
        star = np.round(np.stack([cx + far * np.cos(angle), cy + far * np.sin(angle)], axis=1), 2)
        hole = np.round(np.array([cx, cy]) + 0.2 * (star - [cx, cy]), 2)
        zones.append((k + 1, f"f{k}", f"b{k}", [[star.tolist(), hole.tolist()], [[[30.0 + k, 0.0], [31.0 + k, 0.0], [30.5 + k, 1.0]]]]))
    zones.append((99, "none", "none", []))
    corners = [tuple(p) for z in zones for poly in z[3] for ring in poly for p in ring]
    middles = [((a[0] + b[0]) / 2, (a[1] + b[1]) / 2) for a, b in zip(corners, corners[1:])]
    points = [(float(x), float(y)) for x, y in np.round(r.uniform(-10, 45, (3000, 2)), 2)] + corners + middles
    points += [(None, 1.0), (float("inf"), 1.0), (float("nan"), 2.0)]
    table = spark.createDataFrame(points, "dropoff_x double, dropoff_y double").distinct()
    prioritized = spark.createDataFrame(zones, "priority int, feature_id string, borough string, polygons array<array<array<array<double>>>>")
    odd = {str((None, 1.0)), str((float("inf"), 1.0)), str((float("nan"), 2.0))}
    for row in X.zone_lookup(table, prioritized).collect():
        x, y, found = row
        want = "NA" if str((x, y)) in odd else next((z[2] for z in zones if contains(z[3], x, y)), "NA")
        assert found == want, (x, y)
    near = {(r.dropoff_x, r.dropoff_y, r.feature_id): r.relation for r in X.point_zone_relation(table, prioritized, 0.5).collect()}
    for x, y in set(points[:-3]):
        for _, name, _, polygons in zones:
            assert (near.get((x, y, name)) == "within") == contains(polygons, x, y)
    assert all(near[x, y, z[1]] == "touches" for z in zones for poly in z[3] for ring in poly for x, y in ring)
    assert X.zone_lookup(table, prioritized.limit(0)).select("dropoff_borough").distinct().collect() == [("NA",)]


def test_point_zone_relation(spark):
    zones = X.zone_priority(X.geojson_features(_zones(spark)))
    pts = spark.createDataFrame([(8.0, 8.0), (10.0, 5.0), (10.5, 5.0)], "dropoff_x double, dropoff_y double")
    out = {(r.dropoff_x, r.feature_id): (r.relation, round(r.distance, 9))
           for r in X.point_zone_relation(pts, zones, 1.0).collect()}
    assert out[(8.0, "big")] == ("within", 0.0)
    assert out[(10.0, "big")] == ("touches", 0.0)
    assert out[(10.5, "big")] == ("disjoint", 0.5)


def test_feature_collection_round_trip(spark, sf001):
    zones = read_table(spark, sf001, "zones")
    path = tempfile.mkdtemp(prefix="fc-")
    X.write_feature_collection(X.geojson_features(zones, keep_source=True), os.path.join(path, "fc"))
    doc = json.loads(spark.read.text(os.path.join(path, "fc")).first()[0])
    stored = sorted((r.feature_id or "", json.loads(r.properties)["borough"], json.dumps(json.loads(r.geometry)["coordinates"]))
                    for r in zones.collect())
    back = sorted((f.get("id") or "", f["properties"]["borough"], json.dumps(f["geometry"]["coordinates"]))
                  for f in doc["features"])
    assert len(doc["features"]) == zones.count()
    assert [(a, b) for a, b, _ in back] == [(a, b) for a, b, _ in stored]
    assert [json.loads(c) for *_, c in back] == [json.loads(c) for *_, c in stored]


def test_sample_and_split(spark, sf001):
    raw = X._raw(spark, sf001)
    n = raw.count()
    s1 = X.sample_n(raw, 1000, seed=7)
    assert s1.count() == min(1000, n)
    assert rows_of_spark(s1) == rows_of_spark(X.sample_n(raw, 1000, seed=7))
    parts = X.random_split_labelled(X.parse_trips(raw), [0.8, 0.2], seed=11)
    total = parts.count()
    ones = parts.where(F.col("part") == 1).count()
    assert total == X.parse_trips(raw).count()
    assert abs(ones - 0.2 * total) <= 4 * (0.16 * total) ** 0.5


def test_csv_round_trip_keeps_values(spark, sf001):
    raw = X._raw(spark, sf001)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "trips")
    X.write_trip_csv(raw, path)
    back = X.read_trip_csv(spark, path)

    def norm(df):
        return sorted(tuple("" if v is None else v for v in r) for r in df.collect())

    assert norm(back) == norm(raw)
