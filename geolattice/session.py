"""Session settings and the shared work folder.

Jobs that write tables (ingest, clustered copies, streaming sinks and checkpoints) put
them under the folder the cluster names in ``spark.checkpoint.dir``, which must be
shared storage visible to every executor. Nothing is written to a machine-local
temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings the library's jobs are written for. Adaptive execution re-plans joins and
# splits skewed shuffle partitions at run time; UTC keeps day and hour buckets stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext checkpoints into ``spark.checkpoint.dir`` (set once;
    each call of ``setCheckpointDir`` would start a new sub-folder)."""
    root = checkpoint_root(spark)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/geolattice/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and return it with a short
    plan; used inside iterative jobs so plans do not grow with each round."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (``addPyFile`` of a zip of it), for
    the Python data source and UDFs whose code Spark ships by reference. Done once per
    SparkContext; a cluster that installs the package on its nodes does not need it."""
    sc = spark.sparkContext
    if getattr(sc, "_geolattice_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="geolattice-pyfiles-"), "geolattice.zip")
    with zipfile.ZipFile(out, "w") as z:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
    sc._geolattice_shipped = True
