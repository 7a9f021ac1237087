"""Line-delimited GeoJSON reader: one Feature per line into a zone table.

Each line, stripped of surrounding white space and one trailing comma, must be a JSON
object of type ``Feature``. Properties become typed columns named in lower case; code
fields such as GEOID stay strings so leading zeros survive. The geometry is read in two
passes of ``from_json``: first with ``coordinates`` kept as raw JSON text, then with the
array depth that the geometry type calls for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import geometry as G
from .landing import ReadResult, split_parsed

# Census block-group properties: code fields as strings, land and water areas as longs.
BLOCK_GROUP_PROPERTIES = T.StructType(
    [T.StructField(n, T.StringType()) for n in
     ("STATEFP", "COUNTYFP", "TRACTCE", "BLKGRPCE", "AFFGEOID", "GEOID", "NAME", "LSAD")]
    + [T.StructField("ALAND", T.LongType()), T.StructField("AWATER", T.LongType())]
)

_GEOJSON_KINDS = ("Point", "LineString", "Polygon", "MultiPoint", "MultiLineString", "MultiPolygon")


def _vertices(positions: Column) -> Column:
    return F.transform(positions, lambda p: F.struct(F.get(p, 0).alias("x"), F.get(p, 1).alias("y")))


def _closed(ring: Column) -> Column:
    last = ring[F.size(ring) - 1]
    return (ring[0]["x"] == last["x"]) & (ring[0]["y"] == last["y"])


def geojson_parts(kind: Column, coords: Column) -> Column:
    """Parts array from a GeoJSON geometry type and its raw ``coordinates`` text."""
    d1 = F.from_json(coords, "array<double>")
    d2 = F.from_json(coords, "array<array<double>>")
    d3 = F.from_json(coords, "array<array<array<double>>>")
    d4 = F.from_json(coords, "array<array<array<array<double>>>>")
    return (
        F.when(kind == "Point", F.when(F.size(d1) >= 2, F.array(F.array(F.array(F.struct(d1[0].alias("x"), d1[1].alias("y")))))))
        .when(kind == "LineString", F.array(F.array(_vertices(d2))))
        .when(kind == "Polygon", F.array(F.transform(d3, _vertices)))
        .when(kind == "MultiPoint", F.transform(_vertices(d2), lambda v: F.array(F.array(v))))
        .when(kind == "MultiLineString", F.transform(d3, lambda m: F.array(_vertices(m))))
        .when(kind == "MultiPolygon", F.transform(d4, lambda poly: F.transform(poly, _vertices)))
    )


def read_geojson(
    lines: DataFrame,
    *,
    properties: T.StructType = BLOCK_GROUP_PROPERTIES,
    skip_malformed: bool = False,
) -> ReadResult:
    """Parse a GeoJSON line table into ``file_name, line_no, <properties>, geom``.

    Property columns take the lower-cased names of ``properties``; a missing or null
    property gives null. A null geometry gives a null ``geom``. Malformed: not a JSON
    object of type Feature (a truncated line, for example), an unknown geometry type,
    coordinates of the wrong shape, or a polygon ring that is not closed or has fewer
    than four positions.
    """
    space = F.lit(" \t\r\n\x0b\x0c")
    text = F.btrim(F.regexp_replace(F.btrim(F.col("line"), space), r",$", ""), space)
    schema = T.StructType(
        [
            T.StructField("type", T.StringType()),
            T.StructField("properties", properties),
            T.StructField(
                "geometry",
                T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())]),
            ),
        ]
    )
    j = F.from_json(text, schema)
    # Spark's parser stops at the end of the object. With an end mark after it in a list,
    # any text in between breaks the list or changes its length.
    marked = F.from_json(F.concat(F.lit("["), F.col("_t"), F.lit(',{"type":"end"}]')), "array<struct<type:string>>")
    alone = F.coalesce((F.size(marked) == 2) & (F.get(marked, 1)["type"] == "end"), F.lit(False))
    base = lines.select("file_name", "line_no", "line", text.alias("_t"), G.pinned(j).alias("_j"))
    gtype = F.col("_j.geometry.type")
    parts = F.when(gtype.isNotNull(), geojson_parts(gtype, F.col("_j.geometry.coordinates")))
    parsed = base.withColumn("_parts", G.pinned(parts))
    p = F.col("_parts")
    rings = F.flatten(p)
    areal = gtype.isin("Polygon", "MultiPolygon")
    has_geometry = F.col("_j.geometry").isNotNull()
    reason = (
        F.when(~F.col("_t").startswith("{") | F.col("_j").isNull() | ~alone, F.lit("not a JSON object"))
        .when(F.col("_j.type").isNull() | (F.col("_j.type") != "Feature"), F.lit("not a Feature"))
        .when(has_geometry & ~gtype.isin(*_GEOJSON_KINDS), F.lit("unknown geometry type"))
        .when(has_geometry & p.isNull(), F.lit("coordinates of the wrong shape"))
        .when(
            has_geometry & F.exists(F.flatten(rings), lambda v: v.isNull() | ~G.is_finite(v["x"]) | ~G.is_finite(v["y"])),
            F.lit("coordinate is not a finite number"),
        )
        .when(has_geometry & areal & F.exists(rings, lambda r: F.size(r) < 4), F.lit("ring of fewer than 4 positions"))
        .when(has_geometry & areal & F.exists(rings, lambda r: ~_closed(r)), F.lit("ring is not closed"))
    )
    prop_cols = [F.col(f"_j.properties.{f.name}").alias(f.name.lower()) for f in properties.fields]
    cols = ["file_name", "line_no", *prop_cols, G.pinned(G.geometry(gtype, p)).alias("geom")]
    return split_parsed(parsed, reason, cols, skip_malformed, "GeoJSON")
