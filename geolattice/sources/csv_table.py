"""Headerless CSV as string columns for SQL, and the SQL point constructor.

``spark.read.csv`` reads files; :func:`csv_strings` applies the same CSV parser
(``from_csv``) to a line table, so both give columns ``_c0``, ``_c1``, ... as strings,
extra fields dropped and missing ones null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# SQL text of the geometry struct type.
GEOMETRY_SQL_TYPE = (
    "STRUCT<kind: STRING, parts: ARRAY<ARRAY<ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>>>,"
    " xmin: DOUBLE, ymin: DOUBLE, xmax: DOUBLE, ymax: DOUBLE>"
)


def read_csv_table(spark: SparkSession, path: str, view: str, sep: str = ",") -> DataFrame:
    """Read headerless CSV files as string columns and register them as ``view``."""
    df = spark.read.csv(path, header=False, sep=sep, inferSchema=False)
    df.createOrReplaceTempView(view)
    return df


def csv_strings(lines: DataFrame, n_fields: int, sep: str = ",") -> DataFrame:
    """Parse each non-empty line of a line table into string columns ``_c0`` ..
    ``_c{n_fields-1}`` with Spark's CSV parser; a trailing carriage return is dropped."""
    schema = ", ".join(f"_c{i} STRING" for i in range(n_fields))
    text = F.regexp_replace("line", r"\r$", "")
    parsed = lines.filter(text != "").select(
        "file_name", "line_no", F.from_csv(text, schema, {"sep": sep}).alias("_csv")
    )
    return parsed.select("file_name", "line_no", *[F.col(f"_csv._c{i}").alias(f"_c{i}") for i in range(n_fields)])


def register_st_point(spark: SparkSession) -> None:
    """Register the SQL function ``ST_Point(x, y)``: a Point geometry whose box is the
    point, or null when either argument is null. Being a SQL function, it is inlined
    into the plan and runs in generated code, not in Python."""
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION ST_Point(x DOUBLE, y DOUBLE)
        RETURNS {GEOMETRY_SQL_TYPE}
        RETURN CASE WHEN x IS NULL OR y IS NULL THEN NULL ELSE named_struct(
            'kind', 'Point', 'parts', array(array(array(named_struct('x', x, 'y', y)))),
            'xmin', x, 'ymin', y, 'xmax', x, 'ymax', y) END"""
    )


def to_spatial_table(df: DataFrame, column: str, *attributes: str) -> DataFrame:
    """Make a SQL result usable by the spatial operators: check that ``column`` holds a
    geometry struct and return it as ``geom`` beside the chosen attributes."""
    field = df.schema[column]
    names = [f.name for f in field.dataType.fields] if hasattr(field.dataType, "fields") else []
    if names != ["kind", "parts", "xmin", "ymin", "xmax", "ymax"]:
        raise TypeError(f"column {column!r} is not a geometry struct")
    return df.select(F.col(column).alias("geom"), *attributes)
