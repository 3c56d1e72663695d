"""Incremental cleaning: clean only the export files not cleaned before, and append their lines.

State lives next to the output: ``<output>/_files`` lists every source file already cleaned and
the batch that holds its lines. A run takes the lines of files absent from that list, cleans them
as one batch (medians over that batch), checks the quality rules while writing them to
``<output>/batch=<id>``, and only then records the files. Batches are
numbered from the last recorded one, so a run that stopped after writing but before
recording takes the same number again and overwrites its partial batch: no line is lost or doubled.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import QualityGateError, gate_failures, quality_measures
from .pipelines import CLEAN_PIPELINE, clean_lines
from ..sources.run_log import append_run_record
from ..sources.tables import read_if_stored

_FILES = "_files"


def processed_files(spark: SparkSession, output_path: str) -> DataFrame | None:
    """The files already cleaned into ``output_path``, or None before the first run."""
    return read_if_stored(spark, f"{output_path}/{_FILES}")


def clean_new_files(
    spark: SparkSession,
    raw: DataFrame,
    output_path: str,
    run_log_path: str | None = None,
) -> DataFrame:
    """Clean the lines of files not cleaned before, append them, and return all clean lines.

    A run with new files logs a record, whether it succeeds or fails.
    """
    start = time.monotonic()
    done = processed_files(spark, output_path)
    new = raw if done is None else raw.join(done.select("source_file").distinct(), "source_file", "left_anti")
    files = new.groupBy("source_file").count().persist()  # a row per new file, counted now and recorded after the cleaning
    rows_in = files.agg(F.sum("count")).first()[0] or 0
    if rows_in or done is None:
        last = None if done is None else done.agg(F.max("batch")).first()[0]
        batch = 1 if last is None else last + 1
        try:
            clean = clean_lines(new)
            measures, names = quality_measures(clean)
            gate = Observation("incremental_gate")
            clean.observe(gate, F.count(F.lit(1)).alias("_rows"), *measures).write.mode("overwrite").parquet(f"{output_path}/batch={batch}")
            failures = gate_failures(gate.get, names)
            if failures:
                raise QualityGateError(f"quality rules broken: {failures}")
            files.select("source_file", F.lit(batch).alias("batch")).write.mode("append").parquet(f"{output_path}/{_FILES}")
        except Exception as exc:
            files.unpersist()
            if run_log_path:
                append_run_record(spark, run_log_path, CLEAN_PIPELINE, time.monotonic() - start, 0, "failure", rows_in=rows_in, error=str(exc))
            raise
        if run_log_path:
            append_run_record(spark, run_log_path, CLEAN_PIPELINE, time.monotonic() - start, int(gate.get["_rows"]), "success", rows_in=rows_in)
    files.unpersist()
    return read_clean_batches(spark, output_path)


def read_clean_batch(spark: SparkSession, output_path: str, batch: int) -> DataFrame:
    """The clean lines of one recorded batch."""
    return spark.read.parquet(f"{output_path}/batch={batch}")


def read_clean_batches(spark: SparkSession, output_path: str) -> DataFrame:
    """All clean lines appended so far, from the batches recorded in the file list."""
    done = processed_files(spark, output_path)
    if done is None:
        raise FileNotFoundError(f"nothing cleaned yet under {output_path}")
    batches = [r["batch"] for r in done.select("batch").distinct().collect()]
    if not batches:  # the only batch so far had no files
        return spark.read.parquet(f"{output_path}/batch=1").drop("batch")
    return spark.read.parquet(*[f"{output_path}/batch={b}" for b in batches]).drop("batch")
