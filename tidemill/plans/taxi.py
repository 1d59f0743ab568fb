"""Taxi geo-temporal analysis: trips, borough zones, and drivers' idle time.

Trips arrive as CSV fields held as strings. The job types them (setting unreadable rows
aside with the failing field), keeps plausible trips, finds each drop-off's borough in a
set of GeoJSON zones (first zone in priority order that strictly contains the point),
pairs each driver's consecutive trips and reports the idle time after a drop-off per
borough.

Zones are laid over a grid of cells (``tidemill.operators.zone_grid``). A trip finds the zones of
its cell by an equality join, and only points in a cell on a zone's border are tested against
edges, so the work per trip does not grow with the number of zones.

A licence shared by many cars may hold a large share of all trips. Consecutive-trip
pairing works in (licence, day) partitions and ranking within a licence aggregates
(licence, duration) first, so neither puts one licence's trips into a single task.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import geometry as G
from ..functions.text import strict_double, strict_int
from ..operators.ordered import next_row_in_key
from ..operators.projection import evaluate_once
from ..operators.udfs import LONG_MEAN, mergeable_aggregate, register_long_mean
from ..operators.zone_grid import with_near_zones, zone_holds
from ..session import ensure_utc, scratch_path
from ..sources.tables import read_table, table_path

RAW_COLUMNS = ["medallion", "hack_license", "vendor_id", "rate_code", "pickup_datetime",
               "dropoff_datetime", "passenger_count", "trip_time_in_secs", "trip_distance",
               "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])
TRIP_COLUMNS = ["license", "pickup_time", "dropoff_time", "pickup_x", "pickup_y",
                "dropoff_x", "dropoff_y"]
# The six typed fields in the order a bad row's cause is reported.
CHECKED_FIELDS = ["pickup_datetime", "dropoff_datetime", "pickup_longitude", "pickup_latitude",
                  "dropoff_longitude", "dropoff_latitude"]
# y/M/d H:mm with one- or two-digit month, day and hour, two-digit minutes, optional :ss.
TRIP_TIME_RE = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?\z"
NO_ZONE = "NA"


# ---------------------------------------------------------------------------------------
# Parsing and cleaning
# ---------------------------------------------------------------------------------------

def parse_trip_time(text: Column) -> Column:
    """``yyyy/M/d H:mm`` (UTC, optional ignored ``:ss``) to a timestamp; null if unreadable."""
    minutes_only = F.regexp_replace(text, r"^(\S+ [0-9]{1,2}:[0-9]{2}):[0-9]{2}$", "$1")
    return F.when(text.rlike(TRIP_TIME_RE), F.try_to_timestamp(minutes_only, F.lit("y/M/d H:mm")))


def _typed(raw: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns, each checked field's typed value as ``_v_<field>``, and
    ``cause``: the first non-empty field that does not read (null when all read).

    The typed values come out of a one-row ``inline`` generator. Filters on them cannot
    be pushed below a generator, so each field is parsed once per row; without it,
    Catalyst would substitute the parsing expressions into every later condition and
    re-run the regular expressions for each. The generator stays in generated code.
    """
    typed = {
        "pickup_datetime": parse_trip_time(F.col("pickup_datetime")),
        "dropoff_datetime": parse_trip_time(F.col("dropoff_datetime")),
        "pickup_longitude": strict_double(F.col("pickup_longitude")),
        "pickup_latitude": strict_double(F.col("pickup_latitude")),
        "dropoff_longitude": strict_double(F.col("dropoff_longitude")),
        "dropoff_latitude": strict_double(F.col("dropoff_latitude")),
    }
    cols = list(dict.fromkeys(keep + CHECKED_FIELDS))
    once = raw.select(F.inline(F.array(F.struct(
        *[F.col(c) for c in cols], *[v.alias(f"_v_{k}") for k, v in typed.items()]))))
    bad = [F.when(F.col(c).isNotNull() & (F.col(c) != "") & F.col(f"_v_{c}").isNull(), F.lit(c))
           for c in CHECKED_FIELDS]
    return once.withColumn("cause", F.coalesce(*bad))


def parse_trips(raw: DataFrame) -> DataFrame:
    """Typed trips: licence, pick-up and drop-off times, four coordinates.

    Null or empty fields give nulls and the row is kept; a row with any non-empty but
    unreadable field is left out (see ``bad_trip_rows``).
    """
    typed = _typed(raw, ["hack_license"]).where(F.col("cause").isNull())
    return typed.select(
        F.col("hack_license").alias("license"),
        F.col("_v_pickup_datetime").alias("pickup_time"),
        F.col("_v_dropoff_datetime").alias("dropoff_time"),
        F.col("_v_pickup_longitude").alias("pickup_x"),
        F.col("_v_pickup_latitude").alias("pickup_y"),
        F.col("_v_dropoff_longitude").alias("dropoff_x"),
        F.col("_v_dropoff_latitude").alias("dropoff_y"),
    )


def bad_trip_rows(raw: DataFrame) -> DataFrame:
    """Quarantine: every input row that ``parse_trips`` leaves out, as written, with ``cause``
    naming its first unreadable field."""
    return _typed(raw, RAW_COLUMNS).where(F.col("cause").isNotNull()).select(*RAW_COLUMNS, "cause")


def clean_trips(trips: DataFrame) -> DataFrame:
    """Plausible trips: both times set, whole hours of the duration (truncated toward zero)
    between 0 and 3, and all four coordinates set and non-zero."""
    secs = F.unix_seconds("dropoff_time") - F.unix_seconds("pickup_time")
    coords_ok = [(F.col(c).isNotNull() & (F.col(c) != 0)) for c in
                 ["pickup_x", "pickup_y", "dropoff_x", "dropoff_y"]]
    cond = F.col("pickup_time").isNotNull() & F.col("dropoff_time").isNotNull() \
        & (secs > -3600) & (secs < 14400)
    for c in coords_ok:
        cond = cond & c
    return trips.where(cond)


# ---------------------------------------------------------------------------------------
# Zones
# ---------------------------------------------------------------------------------------

POLYGONS = "array<array<array<array<double>>>>"
RINGS = "array<array<array<double>>>"


def geojson_features(zones: DataFrame, keep_source: bool = False) -> DataFrame:
    """Zone features as rows: id, borough code and name, geometry type, polygons.

    A Polygon becomes one polygon and a MultiPolygon its polygons; a 'Polygon' whose
    coordinates nest four levels deep is read like a MultiPolygon. With ``keep_source``
    the stored properties text and the coordinates' nesting depth are kept for writing
    the features back unchanged.
    """
    geom = F.from_json("geometry", "type string, coordinates string")
    props = F.from_json("properties", "boroughCode int, borough string")
    parsed = zones.select("feature_id", "properties", props.alias("_p"), geom.alias("_g"))
    coords = F.col("_g.coordinates")
    depth = F.length(F.regexp_extract(coords, r"^\s*(\[+)", 1))
    polygons = F.when(depth >= 4, F.from_json(coords, POLYGONS)).otherwise(
        F.array(F.from_json(coords, RINGS)))
    cols = [
        "feature_id",
        F.col("_p.boroughCode").alias("borough_code"),
        F.col("_p.borough").alias("borough"),
        F.col("_g.type").alias("geometry_type"),
        polygons.alias("polygons"),
    ]
    if keep_source:
        cols += [F.col("properties").alias("source_properties"), depth.alias("source_depth")]
    return parsed.select(*cols)


def _open_object(*cols: Column) -> Column:
    """``to_json(struct(cols))`` without its closing brace, so more members can follow."""
    return F.regexp_replace(F.to_json(F.struct(*cols)), r"\}$", "")


def feature_collection_json(features: DataFrame) -> DataFrame:
    """One row holding a GeoJSON FeatureCollection of the features.

    Properties are written back as stored when the features carry their source (see
    ``geojson_features(keep_source=True)``), else built from the borough code and name.
    Coordinates keep their nesting: a plain Polygon writes its single polygon's rings and
    a MultiPolygon (or a 'Polygon' nested four deep) its polygon list. The collection is
    assembled from a small dimension table, so one task writing one file is bounded.
    """
    if "source_properties" in features.columns:
        prop_json = F.col("source_properties")
        nested4 = F.col("source_depth") >= 4
    else:
        prop_json = F.to_json(F.struct(F.col("borough_code").alias("boroughCode"), "borough"))
        nested4 = F.col("geometry_type") == "MultiPolygon"
    coords = F.when(nested4, F.to_json("polygons")).otherwise(F.to_json(F.element_at("polygons", 1)))
    feature = F.concat(
        _open_object(F.lit("Feature").alias("type"), F.col("feature_id").alias("id")),
        F.lit(',"properties":'), prop_json,
        F.lit(',"geometry":'), _open_object(F.col("geometry_type").alias("type")),
        F.lit(',"coordinates":'), coords, F.lit("}}"))
    return features.select(feature.alias("_f")).agg(
        F.concat(F.lit('{"type":"FeatureCollection","features":['),
                 F.array_join(F.collect_list("_f"), ","), F.lit("]}")).alias("value"))


def write_feature_collection(features: DataFrame, path: str) -> None:
    """Write the features as one GeoJSON FeatureCollection file under ``path``."""
    feature_collection_json(features).coalesce(1).write.mode("errorifexists").text(path)


def zone_priority(features: DataFrame) -> DataFrame:
    """Planar area of each zone and its lookup priority (code ascending, area descending).

    The zone table is a small dimension; its single-partition numbering is bounded by it.
    """
    with_area = features.withColumn("area", G.zone_area(F.col("polygons")))
    w = Window.orderBy(F.col("borough_code").asc_nulls_last(), F.col("area").desc(),
                       F.col("feature_id").asc_nulls_last())
    return with_area.withColumn("priority", F.row_number().over(w).cast("int"))


def zone_lookup(trips: DataFrame, prioritized: DataFrame, x_col: str = "dropoff_x",
                y_col: str = "dropoff_y", out_col: str = "dropoff_borough") -> DataFrame:
    """Borough of the first zone in priority order that strictly contains each trip's point.

    'NA' when no zone does, including points in holes or on edges. One row per trip.
    """
    x, y = F.col(x_col), F.col(y_col)
    near = F.col("_zones")
    first = F.get(F.filter(near, lambda z: zone_holds(z, x, y)), F.lit(0))
    found = F.when(near.isNull(), None).when(near[0]["whole"], near[0]).otherwise(first)
    placed = evaluate_once(with_near_zones(trips, prioritized, x_col, y_col), {"_zone": found}, keep=trips.columns)
    borough = F.when(F.col("_zone").isNull(), NO_ZONE).otherwise(F.col("_zone.borough"))
    return placed.select(*trips.columns, borough.alias(out_col))


def point_zone_relation(trips: DataFrame, prioritized: DataFrame, max_distance: float = 0.01,
                        x_col: str = "dropoff_x", y_col: str = "dropoff_y") -> DataFrame:
    """Each trip point against every zone within ``max_distance`` (planar degrees).

    One row per (trip, nearby zone): planar distance to the zone (0 inside or on it) and
    the relation 'within' (strictly inside), 'touches' (on a boundary) or 'disjoint'.
    """
    x, y = F.col(x_col), F.col(y_col)
    pairs = with_near_zones(trips, prioritized, x_col, y_col, max_distance).select(*trips.columns, F.explode("_zones").alias("_z"))
    edges = F.col("_z.polygons")
    relation = (F.when(F.col("_z.whole"), "within").when(G.edges_touch(edges, x, y), "touches")
                .when(G.edges_hold(edges, x, y), "within").otherwise("disjoint"))
    related = evaluate_once(pairs, {
        "feature_id": F.col("_z.feature_id"), "borough": F.col("_z.borough"), "relation": relation,
        "_edge_distance": F.when(~F.col("_z.whole"), G.edges_distance(edges, x, y))}, keep=trips.columns)
    distance = F.when(F.col("relation") == "disjoint", F.col("_edge_distance")).otherwise(F.lit(0.0))
    return related.select(*trips.columns, "feature_id", "borough", distance.alias("distance"), "relation") \
        .where(F.col("distance") <= max_distance)


# ---------------------------------------------------------------------------------------
# Drivers
# ---------------------------------------------------------------------------------------

def trip_idle_gaps(placed: DataFrame) -> DataFrame:
    """For each trip with a next trip of the same licence: its drop-off borough and the
    whole seconds until the next pick-up (possibly zero or negative).

    Trips are ordered per licence by pick-up, drop-off, then drop-off and pick-up
    coordinates; repeated trips are separate consecutive trips.
    """
    order = ["pickup_time", "dropoff_time", "dropoff_x", "dropoff_y", "pickup_x", "pickup_y"]
    paired = next_row_in_key(placed, ["license"], order, "pickup_time", ["pickup_time"],
                             bucket_seconds=86_400)
    return paired.where(F.col("next_pickup_time").isNotNull()).select(
        "license", "pickup_time", "dropoff_time", "next_pickup_time",
        F.col("dropoff_borough").alias("borough"),
        (F.unix_seconds("next_pickup_time") - F.unix_seconds("dropoff_time")).alias("seconds"))


def idle_time_by_zone(gaps: DataFrame, max_seconds: int = 14400) -> DataFrame:
    """Count, mean and sample deviation of gaps with 0 < seconds < ``max_seconds`` per borough."""
    kept = gaps.where((F.col("seconds") > 0) & (F.col("seconds") < max_seconds))
    return kept.groupBy("borough").agg(F.count(F.lit(1)).alias("gaps"),
                                       F.avg("seconds").alias("avg_seconds"),
                                       F.stddev_samp("seconds").alias("stddev_seconds"))


def driver_trip_ranks(trips: DataFrame) -> DataFrame:
    """Rank each licence's trips by duration (descending): rank, dense rank, percent rank and
    cumulative share.

    Ranks depend only on how many trips are longer, so they are computed on
    (licence, duration) counts and joined back; a busy licence contributes one row per
    distinct duration to the window, not one per trip.
    """
    dur = trips.withColumn("duration_s",
                           F.unix_seconds("dropoff_time") - F.unix_seconds("pickup_time"))
    counts = dur.groupBy("license", "duration_s").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("license").orderBy(F.col("duration_s").desc())
    longer = F.coalesce(F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("_c").over(Window.partitionBy("license"))
    ranks = counts.select(
        "license", "duration_s",
        (longer + 1).cast("int").alias("rank"),
        F.dense_rank().over(w).cast("int").alias("dense_rank"),
        F.when(total == 1, F.lit(0.0)).otherwise(longer / (total - 1)).alias("percent_rank"),
        ((longer + F.col("_c")) / total).alias("cume_dist"),
    )
    joined = dur.join(ranks, ["license", "duration_s"], "inner")
    return joined.select("license", "pickup_time", "dropoff_time", "duration_s", "rank",
                         "dense_rank", "percent_rank", "cume_dist")


def zone_hourly_demand(placed: DataFrame) -> DataFrame:
    """Drop-offs per borough and UTC hour of day, one column per hour (null when none)."""
    hours = list(range(24))
    base = placed.select("dropoff_borough", F.hour("dropoff_time").alias("_hour"))
    out = base.groupBy("dropoff_borough").pivot("_hour", hours).agg(F.count(F.lit(1)))
    return out.select("dropoff_borough", *[F.col(str(h)).alias(f"h{h:02d}") for h in hours])


# ---------------------------------------------------------------------------------------
# Storage round trips and sampling
# ---------------------------------------------------------------------------------------

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_trip_csv(raw: DataFrame, path: str) -> None:
    """Write raw trips as gzip CSV with a header; values keep commas, quotes and spaces."""
    raw.write.mode("errorifexists").options(**CSV_OPTIONS).option("compression", "gzip").csv(path)


def read_trip_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read trip CSV under the declared all-string schema."""
    return spark.read.schema(RAW_SCHEMA).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)


def bucketed_trip_table(trips: DataFrame, location: str, database: str = "taxi",
                        table: str = "clean_trips", buckets: int = 16) -> DataFrame:
    """Save trips as a managed table hash-bucketed by licence, read it back, then drop it.

    The table name gets a suffix unique to this run, so no existing table is replaced;
    the database is dropped only when this call created it. The rows read back are
    checkpointed before the table is dropped, so the returned DataFrame outlives it.
    """
    spark = trips.sparkSession
    qualified = f"{database}.{table}_{uuid.uuid4().hex[:12]}"
    created = not spark.catalog.databaseExists(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    try:
        trips.write.bucketBy(buckets, "license").sortBy("license").saveAsTable(qualified)
        back = spark.read.table(qualified).checkpoint(eager=True)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        if created:
            spark.sql(f"DROP DATABASE IF EXISTS {database}")
    return back


def sample_n(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement.

    Plans as a per-partition top-n by a seeded random key plus a merge of at most n rows
    per partition; the same seed over the same input gives the same rows.
    """
    return df.withColumn("_r", F.rand(seed)).orderBy("_r").limit(n).drop("_r")


def random_split_labelled(df: DataFrame, weights: list[float], seed: int,
                          part_col: str = "part") -> DataFrame:
    """Label each row with a part drawn with the given weights, in one pass.

    Every row lands in exactly one part; the same seed over the same input gives the same
    split.
    """
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    r = F.rand(seed)
    part = F.lit(len(weights) - 1)
    for i in reversed(range(len(bounds))):
        part = F.when(F.col("_r") < F.lit(bounds[i]), F.lit(i)).otherwise(part)
    return df.withColumn("_r", r).select(part.cast("int").alias(part_col), *df.columns)


# ---------------------------------------------------------------------------------------
# Jobs over a table folder
# ---------------------------------------------------------------------------------------

def _raw(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(base, "trip_records"))


def _clean(spark, base):
    return clean_trips(parse_trips(_raw(spark, base)))


def _zones(spark, base):
    return zone_priority(geojson_features(read_table(spark, base, "zones")))


def trip_parse_job(spark: SparkSession, base: str) -> DataFrame:
    return parse_trips(_raw(spark, base))


def trip_bad_rows_job(spark: SparkSession, base: str) -> DataFrame:
    return bad_trip_rows(_raw(spark, base))


def trip_clean_job(spark: SparkSession, base: str) -> DataFrame:
    return _clean(spark, base)


def geojson_features_job(spark: SparkSession, base: str) -> DataFrame:
    """Zone features as rows; they are also written back as one FeatureCollection file."""
    zones = read_table(spark, base, "zones")
    write_feature_collection(geojson_features(zones, keep_source=True), scratch_path(spark, "zones-geojson"))
    return geojson_features(zones)


def zone_priority_job(spark: SparkSession, base: str) -> DataFrame:
    return _zones(spark, base).select("feature_id", "borough_code", "borough", "area", "priority")


def zone_lookup_job(spark: SparkSession, base: str) -> DataFrame:
    return zone_lookup(_clean(spark, base), _zones(spark, base))


def point_zone_relation_job(spark: SparkSession, base: str) -> DataFrame:
    return point_zone_relation(_clean(spark, base), _zones(spark, base), 0.01)


def trip_idle_gaps_job(spark: SparkSession, base: str) -> DataFrame:
    return trip_idle_gaps(zone_lookup_job(spark, base))


def zone_idle_time_job(spark: SparkSession, base: str) -> DataFrame:
    """The whole taxi job, with its quarantine and result written under a scratch folder."""
    out = scratch_path(spark, "taxi")
    raw = _raw(spark, base)
    bad_trip_rows(raw).write.mode("errorifexists").parquet(os.path.join(out, "bad_rows"))
    result = idle_time_by_zone(trip_idle_gaps(zone_lookup(clean_trips(parse_trips(raw)),
                                                          _zones(spark, base))))
    result.write.mode("errorifexists").parquet(os.path.join(out, "idle_time"))
    return spark.read.parquet(os.path.join(out, "idle_time"))


def driver_trip_ranks_job(spark: SparkSession, base: str) -> DataFrame:
    return driver_trip_ranks(_clean(spark, base))


def zone_hourly_demand_job(spark: SparkSession, base: str) -> DataFrame:
    return zone_hourly_demand(zone_lookup_job(spark, base))


def trip_csv_roundtrip_job(spark: SparkSession, base: str) -> DataFrame:
    path = scratch_path(spark, "trip-csv")
    write_trip_csv(_raw(spark, base), path)
    return read_trip_csv(spark, path)


def bucketed_trip_table_job(spark: SparkSession, base: str) -> DataFrame:
    return bucketed_trip_table(_clean(spark, base), scratch_path(spark, "taxi-db"))


def sample_n_trips_job(spark: SparkSession, base: str) -> DataFrame:
    return sample_n(_raw(spark, base), 1000, seed=7)


def trip_seconds(raw: DataFrame) -> DataFrame:
    """``vendor_id`` as written and ``value``: trip_time_in_secs as a base-10 bigint (or null)."""
    return raw.select("vendor_id", strict_int(F.col("trip_time_in_secs"), "bigint").alias("value"))


def custom_mean_aggregate_job(spark: SparkSession, base: str) -> DataFrame:
    """Mean trip seconds per vendor with the user-defined mergeable mean.

    The aggregate is also registered for SQL as ``long_mean``.
    """
    register_long_mean(spark, "long_mean")
    return mergeable_aggregate(trip_seconds(_raw(spark, base)), "vendor_id", "value",
                               LONG_MEAN, "mean_secs")


def trip_random_split_job(spark: SparkSession, base: str) -> DataFrame:
    return random_split_labelled(parse_trips(_raw(spark, base)), [0.8, 0.2], seed=11)
