"""Jobs that relate check-ins, venues, footprints and WKT features to the zone layer.

All spatial matching goes through :mod:`geolattice.operators.joins`: grid-keyed
equi-joins followed by the exact cover, intersect or distance predicate. Aggregations
after the join are ordinary ``groupBy`` with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import predicates as P
from ..functions.measures import utc_day
from ..functions.text import normalize_label
from ..operators import graph, joins, stats
from ..operators.search import range_query_polygons
from . import inputs

DISTANCE_RADIUS = 0.1


def _zone_pairs(points: DataFrame, zones: DataFrame, how: str = "inner") -> DataFrame:
    return joins.points_in_polygons(points, zones, geom="zone_geom", how=how)


def _located(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.spread(inputs.located_checkins(spark, data_dir).select("checkin_id", "received_time", "x", "y"))


def spatial_join_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (located check-in row, covering zone)."""
    pts = _located(spark, data_dir)
    return _zone_pairs(pts, inputs.zones(spark, data_dir)).select(
        "checkin_id", "received_time", "zone_file", "zone_line"
    )


def spatial_join_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each zone with matches, its covered check-ins as one list sorted by id.

    The list of one zone is as long as the zone's matches: this is the grouped result
    form the job asks for, built after the join with map-side partial collection.
    """
    pts = _located(spark, data_dir)
    pairs = _zone_pairs(pts, inputs.zones(spark, data_dir))
    m = F.struct("checkin_id", "received_time", "x", "y")
    return pairs.groupBy("zone_file", "zone_line").agg(
        F.count(F.lit(1)).alias("n_matches"), F.sort_array(F.collect_list(m)).alias("matches")
    )


def _wkt_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.wkt_features(spark, data_dir).filter(F.size(F.col("geom.parts")) > 0).select(
        F.col("file_name").alias("wkt_file"), F.col("line_no").alias("wkt_line"), F.col("geom").alias("wkt_geom")
    )


def features_within_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of non-empty WKT features of any kind and the zones that wholly cover them."""
    z = inputs.zones(spark, data_dir).select("zone_file", "zone_line", "zone_geom")
    pairs = joins.covered_pairs(_wkt_shapes(spark, data_dir), z, feature_geom="wkt_geom", polygon_geom="zone_geom")
    return pairs.select("wkt_file", "wkt_line", "zone_file", "zone_line")


def footprints_by_service_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building footprints that each service area touches: wholly inside it, or on its edge."""
    fp = inputs.footprints(spark, data_dir).select(
        F.col("file_name").alias("poly_file"), F.col("line_no").alias("poly_line"), F.col("geom").alias("fp_geom")
    )
    return range_query_polygons(fp, inputs.service_areas(spark, data_dir), geom="fp_geom", window_geom="area_geom").select(
        "shape_id", "poly_file", "poly_line", "covered"
    )


def spatial_join_intersects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of non-empty WKT features and zones that share at least one point."""
    z = inputs.zones(spark, data_dir).select("zone_file", "zone_line", "zone_geom")
    pairs = joins.intersecting_pairs(_wkt_shapes(spark, data_dir), z, left_geom="wkt_geom", right_geom="zone_geom")
    return pairs.select("wkt_file", "wkt_line", "zone_file", "zone_line")


def _venue_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.spread(inputs.venues(spark, data_dir).select("venue_id", "x", "y"))


def distance_join_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs (venue, zone) where the zone lies wholly within 0.1 degrees of the venue."""
    z = inputs.zones(spark, data_dir).select("zone_file", "zone_line", "zone_geom")
    pairs = joins.points_near_geometries(
        _venue_points(spark, data_dir), z, DISTANCE_RADIUS, predicate="covered", geom="zone_geom"
    )
    return pairs.select("venue_id", "zone_file", "zone_line")


def distance_join_intersects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs (venue, zone) where the zone comes within 0.1 degrees of the venue."""
    z = inputs.zones(spark, data_dir).select("zone_file", "zone_line", "zone_geom")
    pairs = joins.points_near_geometries(
        _venue_points(spark, data_dir), z, DISTANCE_RADIUS, predicate="intersects", geom="zone_geom"
    )
    return pairs.select("venue_id", "zone_file", "zone_line")


def checkins_outside_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located check-in rows covered by no zone (an anti-join on the grid)."""
    pts = _located(spark, data_dir)
    return _zone_pairs(pts, inputs.zones(spark, data_dir), how="left_anti")


def _clean_pairs(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    pts = inputs.clean(spark, data_dir).select("checkin_id", "x", "y", *cols)
    return _zone_pairs(pts, inputs.zones(spark, data_dir))


def checkins_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean check-ins and distinct users in every zone, zero for empty zones."""
    counts = _clean_pairs(spark, data_dir, "user_id").groupBy("zone_file", "zone_line").agg(
        F.count(F.lit(1)).alias("n_checkins"), F.count_distinct("user_id").alias("n_users")
    )
    z = inputs.zones(spark, data_dir).select("zone_file", "zone_line", "geoid")
    return z.join(counts, ["zone_file", "zone_line"], "left").select(
        "zone_file", "zone_line", "geoid",
        F.coalesce("n_checkins", F.lit(0)).alias("n_checkins"), F.coalesce("n_users", F.lit(0)).alias("n_users"),
    )


def zone_daily_checkin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean check-ins per zone and UTC day of check-in time."""
    return _clean_pairs(spark, data_dir, "day").groupBy("zone_file", "zone_line", "day").agg(
        F.count(F.lit(1)).alias("n_checkins")
    )


def zone_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean check-ins per zone and normalised category label."""
    pairs = _clean_pairs(spark, data_dir, "label").withColumn("category", normalize_label("label"))
    return pairs.groupBy("zone_file", "zone_line", "category").agg(F.count(F.lit(1)).alias("n_checkins"))


def approx_distinct_users_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct users per zone with matches."""
    return _clean_pairs(spark, data_dir, "user_id").groupBy("zone_file", "zone_line").agg(
        stats.approx_distinct(F.col("user_id"), 0.01).alias("n_users_est")
    )


def user_home_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's zone with the most clean check-ins (ties: smallest zone)."""
    clean = inputs.clean(spark, data_dir)
    pairs = _zone_pairs(clean.select("checkin_id", "x", "y", "user_id"), inputs.zones(spark, data_dir))
    per = pairs.groupBy("user_id", "zone_file", "zone_line", "geoid").agg(F.count(F.lit(1)).alias("n_checkins"))
    best = per.groupBy("user_id").agg(
        F.min(F.struct((-F.col("n_checkins")).alias("neg"), "zone_file", "zone_line", "geoid")).alias("b")
    ).select("user_id", "b.zone_file", "b.zone_line", "b.geoid", (-F.col("b.neg")).alias("n_checkins"))
    totals = clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_total"))
    return best.join(totals, "user_id").select("user_id", "zone_file", "zone_line", "geoid", "n_checkins", "n_total")


def zone_area_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar area, vertex count, box and check-in density of every zone."""
    p, j, acc = P._v("p"), P._v("j"), P._v("acc")

    def ring_area(r: str) -> str:
        i, a = P._v("i"), P._v("acc")
        return (
            f"abs(aggregate(sequence(0, size({r}) - 2), 0D, ({a}, {i}) -> {a}"
            f" + {r}[{i}].x * {r}[{i} + 1].y - {r}[{i} + 1].x * {r}[{i}].y)) / 2"
        )

    member_area = (
        f"aggregate(sequence(0, size({p}) - 1), 0D, ({acc}, {j}) -> {acc}"
        f" + IF({j} = 0, 1, -1) * {ring_area(f'{p}[{j}]')})"
    )
    area = F.expr(f"aggregate(zone_geom.parts, 0D, (s, {p}) -> s + {member_area})")
    z = inputs.zones(spark, data_dir).select(
        "zone_file", "zone_line", area.alias("area"),
        F.size(F.flatten(F.flatten("zone_geom.parts"))).cast("int").alias("n_vertices"),
        F.col("zone_geom.xmin").alias("xmin"), F.col("zone_geom.ymin").alias("ymin"),
        F.col("zone_geom.xmax").alias("xmax"), F.col("zone_geom.ymax").alias("ymax"),
    )
    counts = checkins_per_zone(spark, data_dir).select("zone_file", "zone_line", "n_checkins")
    return z.join(counts, ["zone_file", "zone_line"], "left").select(
        "zone_file", "zone_line", "area", "n_vertices", "xmin", "ymin", "xmax", "ymax",
        F.when(F.col("area") != 0, F.coalesce("n_checkins", F.lit(0)) / F.col("area")).alias("density"),
    )


def zone_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unordered pair of distinct zone rows that share at least one point."""
    z = inputs.zones(spark, data_dir).select("zone_file", "zone_line", "zone_geom")
    a = z.select(F.col("zone_file").alias("a_file"), F.col("zone_line").alias("a_line"), F.col("zone_geom").alias("a_geom"))
    b = z.select(F.col("zone_file").alias("b_file"), F.col("zone_line").alias("b_line"), F.col("zone_geom").alias("b_geom"))
    pairs = joins.intersecting_pairs(a, b, left_geom="a_geom", right_geom="b_geom")
    ordered = F.struct("a_file", "a_line") < F.struct("b_file", "b_line")
    return pairs.filter(ordered).select("a_file", "a_line", "b_file", "b_line")


def zone_overlap_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the zone overlap relation, named by their least zone."""
    z = inputs.zones(spark, data_dir).select(F.struct("zone_file", "zone_line").alias("node"))
    edges = zone_overlap_pairs(spark, data_dir).select(
        F.struct(F.col("a_file").alias("zone_file"), F.col("a_line").alias("zone_line")).alias("src"),
        F.struct(F.col("b_file").alias("zone_file"), F.col("b_line").alias("zone_line")).alias("dst"),
    )
    comp = graph.connected_components(z, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("comp_size"))
    return comp.join(sizes, "component").select(
        F.col("node.zone_file").alias("zone_file"), F.col("node.zone_line").alias("zone_line"),
        F.col("component.zone_file").alias("comp_file"), F.col("component.zone_line").alias("comp_line"),
        "comp_size",
    )


def footprints_covering_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs (venue, footprint row) where the footprint covers the venue."""
    fp = inputs.footprints(spark, data_dir).select(
        F.col("file_name").alias("poly_file"), F.col("line_no").alias("poly_line"), F.col("geom").alias("fp_geom")
    )
    pairs = joins.points_in_polygons(_venue_points(spark, data_dir), fp, geom="fp_geom")
    return pairs.select("venue_id", "poly_file", "poly_line")


def footprint_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footprints fully covered by the rectangle window."""
    from .search import WINDOW
    from ..operators.search import range_query

    fp = inputs.footprints(spark, data_dir)
    return range_query(fp, **WINDOW, predicate="covers").select("file_name", "line_no", "geom", "attributes")


def footprint_distance_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs (footprint, CSV point) where the point's 0.1-degree disc covers the footprint."""
    from ..operators.transforms import make_circles

    pts = inputs.csv_points(spark, data_dir)
    circles = make_circles(pts, DISTANCE_RADIUS).select(
        F.col("file_name").alias("point_file"), F.col("line_no").alias("point_line"),
        F.col("circle.x").alias("cx"), F.col("circle.y").alias("cy"),
    )
    fp = inputs.footprints(spark, data_dir).select(
        F.col("file_name").alias("poly_file"), F.col("line_no").alias("poly_line"), F.col("geom").alias("fp_geom")
    )
    pairs = joins.points_near_geometries(circles, fp, DISTANCE_RADIUS, predicate="covered", x="cx", y="cy", geom="fp_geom")
    return pairs.select("poly_file", "poly_line", "point_file", "point_line")


def point_self_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered pair of parsed CSV point rows at identical coordinates.

    For points, 'right covers left' is equality of x and y, so this is an equi-join on
    the coordinates. A location held by n rows gives n * n pairs, as the result is
    defined; the join is skew-tolerant through adaptive skew-join splitting.
    """
    pts = inputs.csv_points(spark, data_dir)
    left = pts.select(F.col("file_name").alias("left_file"), F.col("line_no").alias("left_line"), "x", "y")
    right = pts.select(F.col("file_name").alias("right_file"), F.col("line_no").alias("right_line"),
                       F.col("x").alias("rx"), F.col("y").alias("ry"))
    return left.join(right, (F.col("x") == F.col("rx")) & (F.col("y") == F.col("ry"))).select(
        "left_file", "left_line", "right_file", "right_line"
    )
