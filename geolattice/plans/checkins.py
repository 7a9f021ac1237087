"""Jobs over the check-in feed: ingest and merge, feed monitoring, density grids,
mobility measures and venue summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.measures import (
    MAX_MERCATOR_LAT,
    decimal_cell,
    haversine_km,
    mercator_tile,
    planar_distance,
    seconds_between,
    utc_day,
)
from ..operators import cleaning, joins, stats
from ..operators.feed import ingest, merge_batches
from ..operators.sequences import with_previous
from ..session import work_path
from . import inputs

CELL_PER_DEGREE = 100  # 0.01-degree cells
TILE_ZOOM = 12
MAX_SPEED_KMH = 1000.0
LATE_SECONDS = 3600


def ingest_checkins(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and de-duplicate the raw feed, write the clean table partitioned by day
    and the quarantine of bad rows, and return the clean table as written."""
    out = out_dir or work_path(spark, "ingest_checkins")
    result = ingest(inputs.raw_checkins(spark, data_dir), f"{out}/clean", f"{out}/quarantine")
    return result.select(*cleaning.CHECKIN_COLUMNS, "geom", "day")


def upsert_checkins(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the feed into the clean table one arrival day at a time; first arrival wins."""
    out = out_dir or work_path(spark, "upsert_checkins")
    table = merge_batches(spark, inputs.raw_checkins(spark, data_dir), f"{out}/clean", f"{out}/quarantine")
    return table.select(*cleaning.CHECKIN_COLUMNS, "geom", "day")


def duplicate_checkin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-in ids delivered more than once, with the number of differing copies."""
    raw = inputs.raw_checkins(spark, data_dir)
    # A struct of all columns compares nulls as equal; NaN is folded to one value first.
    norm = [F.when(F.isnan(c), F.lit(float("nan"))).otherwise(F.col(c)).alias(c) if c in ("x", "y") else F.col(c)
            for c in raw.columns]
    row = F.struct(*norm)
    return (
        raw.groupBy("checkin_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(row).alias("n_distinct_rows"),
            F.min("received_time").alias("first_received"),
            F.max("received_time").alias("last_received"),
        )
        .filter(F.col("n_rows") > 1)
    )


def late_checkin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of check-in time: arrivals, late arrivals, early arrivals, worst delay."""
    c = inputs.clean(spark, data_dir).withColumn("delay", seconds_between("received_time", "checkin_time"))
    return c.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_checkins"),
        F.count(F.when(F.col("delay") > LATE_SECONDS, 1)).alias("n_late"),
        F.count(F.when(F.col("delay") < 0, 1)).alias("n_early"),
        F.max("delay").alias("max_delay_s"),
    )


def _cells(df: DataFrame) -> DataFrame:
    return df.withColumn("cx", decimal_cell("x", CELL_PER_DEGREE)).withColumn("cy", decimal_cell("y", CELL_PER_DEGREE))


def grid_density_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean check-ins and distinct users per 0.01-degree cell."""
    return _cells(inputs.clean(spark, data_dir)).groupBy("cx", "cy").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("n_users")
    )


def hotspot_cells_top_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k busiest 0.01-degree cells, ranked (ties by cx, then cy)."""
    counts = _cells(inputs.clean(spark, data_dir)).groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), "cx", "cy").limit(k)
    w = Window.orderBy(F.col("n").desc(), "cx", "cy")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "cx", "cy", "n")


def web_map_tile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean check-ins per Web Mercator tile at zoom 12."""
    c = inputs.clean(spark, data_dir).filter(F.abs("y") <= MAX_MERCATOR_LAT)
    tx, ty = mercator_tile("x", "y", TILE_ZOOM)
    return c.groupBy(tx.alias("tx"), ty.alias("ty")).agg(F.count(F.lit(1)).alias("n_checkins")).select(
        F.lit(TILE_ZOOM).alias("z"), "tx", "ty", "n_checkins"
    )


def approx_heavy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """0.01-degree cells with at least 0.1% of clean check-ins, by a bounded-memory
    heavy-hitter summary (estimates at most 0.05% of all rows too high)."""
    c = _cells(inputs.clean(spark, data_dir))
    # Pack (cx, cy) into one long: both fit in 32 bits.
    key = (F.col("cx").cast("long") * F.lit(1 << 32)) + (F.col("cy").cast("long") + F.lit(1 << 31))
    hh = stats.heavy_hitters(c.select(key.alias("key")), 0.001, 0.0005)
    cy = (F.pmod(F.col("key"), F.lit(1 << 32)) - F.lit(1 << 31)).cast("int")
    cx = ((F.col("key") - F.pmod(F.col("key"), F.lit(1 << 32))) / F.lit(1 << 32)).cast("int")
    return hh.select(cx.alias("cx"), cy.alias("cy"), F.col("n_est").cast("long").alias("n_est"))


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct (x, y) locations, with the exact row count."""
    pts = inputs.located_checkins(spark, data_dir)
    agg = pts.agg(stats.approx_distinct(F.struct("x", "y"), 0.005).alias("est"), F.count(F.lit(1)).alias("n_rows"))
    return agg.select(F.least("est", "n_rows").alias("n_locations"), "n_rows")


def approx_coordinate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles 1%, 25%, 50%, 75%, 99% of longitude and latitude."""
    pts = inputs.located_checkins(spark, data_dir)
    return stats.approx_quantiles(pts, ["x", "y"], [0.01, 0.25, 0.5, 0.75, 0.99])


def _ordered_steps(c: DataFrame) -> DataFrame:
    """Each check-in with its user's previous check-in by (checkin_time, checkin_id)."""
    return with_previous(
        c, "user_id", utc_day("checkin_time"), ["checkin_time", "checkin_id"],
        ["x", "y", "checkin_time", "checkin_id"],
    ).withColumnRenamed("prev_checkin_time", "prev_time")


def impossible_travel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive check-ins of a user implying travel faster than 1000 km/h.

    Predecessors come from windows per user and day, bridged across days by a
    per-day summary, so one busy account never lands whole in a single task.
    """
    c = inputs.clean(spark, data_dir).select("user_id", "checkin_id", "checkin_time", "x", "y")
    s = _ordered_steps(c).filter(F.col("prev_checkin_id").isNotNull())
    s = s.withColumn("distance_km", haversine_km("prev_x", "prev_y", "x", "y")).withColumn(
        "gap_s", seconds_between("checkin_time", "prev_time")
    ).withColumn("speed_kmh", F.when(F.col("gap_s") != 0, F.col("distance_km") / (F.col("gap_s") / 3600.0)))
    flag = (F.col("speed_kmh") > MAX_SPEED_KMH) | ((F.col("gap_s") == 0) & (F.col("distance_km") > 1.0))
    return s.filter(flag).select("user_id", "prev_checkin_id", "checkin_id", "distance_km", "gap_s", "speed_kmh")


def user_daily_travel_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and day: check-ins and total haversine distance between consecutive ones."""
    c = inputs.clean(spark, data_dir).select("user_id", "day", "checkin_id", "checkin_time", "x", "y")
    w = Window.partitionBy("user_id", "day").orderBy("checkin_time", "checkin_id")
    s = c.withColumn("prev_x", F.lag("x").over(w)).withColumn("prev_y", F.lag("y").over(w))
    leg = F.when(F.col("prev_x").isNotNull(), haversine_km("prev_x", "prev_y", "x", "y")).otherwise(F.lit(0.0))
    return s.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n_checkins"), F.sum(leg).alias("distance_km"))


def user_radius_of_gyration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroid and radius of gyration of each user's clean check-ins (users with 2+).

    The radius is sqrt(var_pop(x) + var_pop(y)), the root mean squared distance to the
    centroid; Spark's population variance merges partial central moments, so it is
    one map-side-combined pass and free of the cancellation of E[x^2] - E[x]^2.
    """
    c = inputs.clean(spark, data_dir)
    g = c.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("cx"), F.avg("y").alias("cy"),
        F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
    ).filter(F.col("n") >= 2)
    return g.select("user_id", "n", "cx", "cy", F.sqrt(F.col("vx") + F.col("vy")).alias("rog"))


def venue_checkin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue named by clean check-ins: counts, users, first and last visit, name and category."""
    c = inputs.clean(spark, data_dir).filter(F.col("venue_id").isNotNull())
    agg = c.groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("n_checkins"), F.count_distinct("user_id").alias("n_users"),
        F.min("checkin_time").alias("first_checkin"), F.max("checkin_time").alias("last_checkin"),
    )
    v = inputs.venues(spark, data_dir).select("venue_id", "name", "category")
    return agg.join(v, "venue_id", "left")


def top_venues_by_category(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most visited venues of each category."""
    counts = venue_checkin_counts(spark, data_dir).filter(F.col("category").isNotNull())
    w = Window.partitionBy("category").orderBy(F.col("n_checkins").desc(), "venue_id")
    return counts.select("category", "venue_id", "n_checkins", F.row_number().over(w).cast("int").alias("rank")).filter(
        F.col("rank") <= k
    ).select("category", "rank", "venue_id", "n_checkins")


def checkin_venue_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from each clean check-in to the venue it names; far when over 0.01 degrees."""
    c = inputs.clean(spark, data_dir).filter(F.col("venue_id").isNotNull()).select("checkin_id", "venue_id", "x", "y")
    v = inputs.venues(spark, data_dir).select("venue_id", F.col("x").alias("vx"), F.col("y").alias("vy"))
    j = c.join(v, "venue_id", "left")
    d = planar_distance("x", "y", "vx", "vy")
    found = F.col("vx").isNotNull()
    return j.select(
        "checkin_id", "venue_id", found.alias("venue_found"), F.when(found, d).alias("distance"),
        F.when(found, d > 0.01).alias("far"),
    )


# Reference SQL (DuckDB, tables as views under their own names) stating what the jobs
# above return. CLEAN_CHECKINS_SQL is the shared definition of a clean check-in; copies
# tied on received_time are interchangeable, and the SQL breaks such ties in the same
# column order as the Spark aggregate so that both pick the same copy.
CLEAN_CHECKINS_SQL = """
clean AS (
  SELECT * EXCLUDE (rn),
         DATE '1970-01-01' + CAST(floor(epoch_us(checkin_time) / 86400000000) AS INTEGER) AS day
  FROM (SELECT *, row_number() OVER (
            PARTITION BY checkin_id
            ORDER BY received_time, user_id NULLS FIRST, venue_id NULLS FIRST, x, y, label NULLS FIRST,
                     checkin_time NULLS FIRST, note NULLS FIRST) AS rn
        FROM checkins
        WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
          AND x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90)
  WHERE rn = 1)
"""

DUPLICATE_CHECKIN_REPORT_SQL = """
SELECT checkin_id, count(*) AS n_rows,
       count(DISTINCT (checkin_id, user_id, venue_id, x, y, label, checkin_time, received_time, note)) AS n_distinct_rows,
       min(received_time) AS first_received, max(received_time) AS last_received
FROM checkins GROUP BY checkin_id HAVING count(*) > 1
"""

LATE_CHECKIN_REPORT_SQL = f"""
WITH {CLEAN_CHECKINS_SQL},
d AS (SELECT day, (epoch_us(received_time) - epoch_us(checkin_time)) / 1e6 AS delay FROM clean)
SELECT day, count(*) AS n_checkins, count(*) FILTER (WHERE delay > 3600) AS n_late,
       count(*) FILTER (WHERE delay < 0) AS n_early, max(delay) AS max_delay_s
FROM d GROUP BY day
"""

GRID_DENSITY_HEATMAP_SQL = f"""
WITH {CLEAN_CHECKINS_SQL}
SELECT CAST(floor(CAST(CAST(x AS VARCHAR) AS DECIMAL(38, 12)) * 100) AS INTEGER) AS cx,
       CAST(floor(CAST(CAST(y AS VARCHAR) AS DECIMAL(38, 12)) * 100) AS INTEGER) AS cy,
       count(*) AS n, count(DISTINCT user_id) AS n_users
FROM clean GROUP BY 1, 2
"""

HOTSPOT_CELLS_TOP_K_SQL = f"""
WITH {CLEAN_CHECKINS_SQL},
c AS (SELECT CAST(floor(CAST(CAST(x AS VARCHAR) AS DECIMAL(38, 12)) * 100) AS INTEGER) AS cx,
             CAST(floor(CAST(CAST(y AS VARCHAR) AS DECIMAL(38, 12)) * 100) AS INTEGER) AS cy, count(*) AS n
      FROM clean GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY n DESC, cx, cy) AS INTEGER) AS rank, cx, cy, n
FROM c QUALIFY rank <= 100
"""

WEB_MAP_TILE_COUNTS_SQL = f"""
WITH {CLEAN_CHECKINS_SQL},
t AS (SELECT least(greatest(floor((x + 180) / 360 * 4096), 0), 4095) AS tx,
             least(greatest(floor((1 - ln(tan(radians(y)) + 1 / cos(radians(y))) / pi()) / 2 * 4096), 0), 4095) AS ty
      FROM clean WHERE abs(y) <= 85.0511287798)
SELECT 12 AS z, CAST(tx AS INTEGER) AS tx, CAST(ty AS INTEGER) AS ty, count(*) AS n_checkins FROM t GROUP BY tx, ty
"""

VENUE_CHECKIN_COUNTS_SQL = f"""
WITH {CLEAN_CHECKINS_SQL}
SELECT c.venue_id, count(*) AS n_checkins, count(DISTINCT c.user_id) AS n_users,
       min(c.checkin_time) AS first_checkin, max(c.checkin_time) AS last_checkin,
       any_value(v.name) AS name, any_value(v.category) AS category
FROM clean c LEFT JOIN venues v ON c.venue_id = v.venue_id
WHERE c.venue_id IS NOT NULL GROUP BY c.venue_id
"""

TOP_VENUES_BY_CATEGORY_SQL = f"""
WITH {CLEAN_CHECKINS_SQL},
counts AS (SELECT venue_id, count(*) AS n_checkins FROM clean WHERE venue_id IS NOT NULL GROUP BY venue_id)
SELECT v.category, CAST(row_number() OVER (PARTITION BY v.category ORDER BY c.n_checkins DESC, v.venue_id) AS INTEGER) AS rank,
       v.venue_id, c.n_checkins
FROM counts c JOIN venues v ON c.venue_id = v.venue_id
WHERE v.category IS NOT NULL QUALIFY rank <= 10
"""

USER_RADIUS_OF_GYRATION_SQL = f"""
WITH {CLEAN_CHECKINS_SQL},
m AS (SELECT user_id, count(*) AS n, avg(x) AS cx, avg(y) AS cy FROM clean GROUP BY user_id HAVING count(*) >= 2)
SELECT m.user_id, m.n, m.cx, m.cy, sqrt(avg((c.x - m.cx) * (c.x - m.cx) + (c.y - m.cy) * (c.y - m.cy))) AS rog
FROM m JOIN clean c USING (user_id) GROUP BY m.user_id, m.n, m.cx, m.cy
"""

_HAVERSINE = ("2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians({y2} - {y1}) / 2), 2)"
              " + cos(radians({y1})) * cos(radians({y2})) * pow(sin(radians({x2} - {x1}) / 2), 2))))")

USER_DAILY_TRAVEL_DISTANCE_SQL = f"""
WITH {CLEAN_CHECKINS_SQL},
s AS (SELECT user_id, day, x, y,
             lag(x) OVER w AS px, lag(y) OVER w AS py
      FROM clean WINDOW w AS (PARTITION BY user_id, day ORDER BY checkin_time, checkin_id))
SELECT user_id, day, count(*) AS n_checkins,
       sum(CASE WHEN px IS NULL THEN 0 ELSE {_HAVERSINE.format(x1="px", y1="py", x2="x", y2="y")} END) AS distance_km
FROM s GROUP BY user_id, day
"""

IMPOSSIBLE_TRAVEL_FLAGS_SQL = f"""
WITH {CLEAN_CHECKINS_SQL},
s AS (SELECT user_id, checkin_id, checkin_time, x, y,
             lag(checkin_id) OVER w AS prev_checkin_id, lag(checkin_time) OVER w AS prev_time,
             lag(x) OVER w AS px, lag(y) OVER w AS py
      FROM clean WINDOW w AS (PARTITION BY user_id ORDER BY checkin_time, checkin_id)),
d AS (SELECT user_id, prev_checkin_id, checkin_id,
             {_HAVERSINE.format(x1="px", y1="py", x2="x", y2="y")} AS distance_km,
             (epoch_us(checkin_time) - epoch_us(prev_time)) / 1e6 AS gap_s
      FROM s WHERE prev_checkin_id IS NOT NULL)
SELECT user_id, prev_checkin_id, checkin_id, distance_km, gap_s,
       CASE WHEN gap_s <> 0 THEN distance_km / (gap_s / 3600) END AS speed_kmh
FROM d WHERE (gap_s <> 0 AND distance_km / (gap_s / 3600) > 1000) OR (gap_s = 0 AND distance_km > 1)
"""

CHECKIN_VENUE_DISTANCE_SQL = f"""
WITH {CLEAN_CHECKINS_SQL}
SELECT c.checkin_id, c.venue_id, v.venue_id IS NOT NULL AS venue_found,
       CASE WHEN v.venue_id IS NOT NULL THEN sqrt((c.x - v.x) * (c.x - v.x) + (c.y - v.y) * (c.y - v.y)) END AS distance,
       CASE WHEN v.venue_id IS NOT NULL THEN sqrt((c.x - v.x) * (c.x - v.x) + (c.y - v.y) * (c.y - v.y)) > 0.01 END AS far
FROM clean c LEFT JOIN venues v ON c.venue_id = v.venue_id
WHERE c.venue_id IS NOT NULL
"""
