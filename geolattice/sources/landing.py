"""Landing files as line tables, and the result type shared by all text readers.

The text readers work on a *line table* with columns ``file_name``, ``line_no`` (1-based)
and ``line``: one row per line of a landing file. Such a table is either already stored
(for example as Parquet by an ingestion service) or made from raw text files with
:func:`read_text_lines`. Keeping the file name and line number on every row lets a
malformed record be reported with its exact position, and lets every reader run as a
narrow projection over as many partitions as the table has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geometry import pinned

LINE_COLUMNS = ("file_name", "line_no", "line")


@dataclass(frozen=True)
class ReadResult:
    """Rows a reader parsed, and the lines it rejected.

    ``rows`` is lazy. When the reader was asked not to skip malformed lines, evaluating
    ``rows`` fails on the first malformed line it meets. ``malformed`` always lists the
    rejected lines with ``file_name``, ``line_no``, ``line`` and ``reason``.
    """

    rows: DataFrame
    malformed: DataFrame

    def write_quarantine(self, path: str) -> None:
        """Add the rejected lines to the Parquet table at ``path``."""
        self.malformed.write.mode("append").parquet(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files under ``path`` into a line table.

    Each file is read whole by one task and split into numbered lines, since Spark's
    line reader does not expose line numbers. Landing files are small, and many files
    give many tasks. A trailing newline does not produce an extra empty line.
    """
    raw = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file_name"), F.col("value")
    )
    body = F.regexp_replace("value", r"\n$", "")
    return raw.select(
        "file_name", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")
    ).select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def fail_on(bad: Column, message: Column) -> Column:
    """A filter condition that raises ``message`` for a bad row and keeps the rest.

    ``raise_error`` must sit in a filter: in a projection, Catalyst prunes it away when
    the column is not used (for example under ``count()``).
    """
    return F.when(bad, F.raise_error(message)).otherwise(F.lit(True))


def split_parsed(
    parsed: DataFrame,
    reason: Column,
    row_columns: list[Column | str],
    skip_malformed: bool,
    source: str,
) -> ReadResult:
    """Turn a parsed line table into a :class:`ReadResult`.

    ``reason`` is null for a good line and names the defect otherwise.
    """
    # Pinned: the filters on the reason stay above this projection instead of being
    # pushed (with the whole parse) below a preceding repartition into the scan, and
    # each line is parsed once.
    tagged = parsed.withColumn("_reason", pinned(reason))
    malformed = tagged.filter(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", "line", F.col("_reason").alias("reason")
    )
    good = tagged
    if not skip_malformed:
        msg = F.concat(
            F.lit(f"malformed {source} line "),
            F.col("file_name"),
            F.lit(":"),
            F.col("line_no").cast("string"),
            F.lit(" ("),
            F.col("_reason"),
            F.lit(")"),
        )
        good = good.filter(fail_on(F.col("_reason").isNotNull(), msg))
    rows = good.filter(F.col("_reason").isNull()).select(*row_columns)
    return ReadResult(rows, malformed)
