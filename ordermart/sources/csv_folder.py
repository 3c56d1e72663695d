"""Folders of CSV exports of any size: files with the same header are read together by Spark's own reader."""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import header_name
from .csv_files import DIALECT


def file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """First line with text of each file below ``folder``: ``source_file``, ``header`` (null if there is none).

    Only the first split of a file can hold it. Files of zero bytes are left out.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(folder).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("at"),
        F.monotonically_increasing_id().alias("line_no"), F.regexp_replace("value", "^\ufeff|\r$", "").alias("line"),
    )
    return lines.where("at = 0").groupBy("source_file").agg(F.expr("min_by(line, line_no) FILTER (WHERE line <> '')").alias("header"))


def read_csv_folder(spark: SparkSession, headers: DataFrame, columns: list[str], line_breaks: bool = True) -> DataFrame:
    """The records of all files as text: ``columns``, found by normalized header name, and ``source_file``.

    ``headers`` is what :func:`file_headers` returns. A column that a file lacks, or an empty field, is null; of columns
    with the same name the first counts. With ``line_breaks`` fields may hold line breaks, and a file is read by one
    task from start to end. Without them, large files are split among tasks.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, "source_file"]])
    groups = headers.where("header IS NOT NULL").groupBy("header").agg(F.collect_list("source_file").alias("files")).collect()  # names only
    parts = []
    for group in sorted(groups, key=lambda g: g.header):
        names = [header_name(n) for n in next(csv.reader([group.header]))]
        fields = T.StructType([T.StructField(f"_c{k}", T.StringType()) for k in range(len(names))])
        reader = spark.read.schema(fields).options(**DIALECT).option("multiLine", str(line_breaks).lower()).option("enforceSchema", "true")
        records = reader.csv([unquote(f) for f in group.files])
        found = [F.nullif(f"_c{names.index(c)}", F.lit("")) if c in names else F.lit(None).cast("string") for c in columns]
        parts.append(records.select(*[v.alias(c) for v, c in zip(found, columns, strict=True)], F.col("_metadata.file_path").alias("source_file")))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
