"""Reading the input tables and locating the session's shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import raw_feed_schema


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a table folder."""
    return spark.read.parquet(table_path(base_dir, name))


def read_order_lines(spark: SparkSession, base_dir: str, name: str = "order_lines_raw") -> DataFrame:
    """The raw order-line feed with an explicit all-text schema (no inference, no typing)."""
    schema = raw_feed_schema()
    return spark.read.schema(schema).parquet(table_path(base_dir, name)).select(*[F.col(f.name) for f in schema.fields])


def work_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a local session
    without one gets a fresh temporary folder, registered as its checkpoint folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    ctx_dir = sc.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordermart-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is stored there; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
