"""Storing and querying the star-schema warehouse.

Files: each table lives under ``<base>/<table>``. A plain store overwrites that folder. A merge that
reads the table it replaces cannot overwrite its own input, so such tables are versioned:
``<base>/<table>/version=<n>`` holds each complete copy and ``<base>/<table>/_versions`` records,
by appending one row after the data is committed, which versions are complete. Readers take the
highest recorded version; a copy whose job died before it was recorded is never read, and the
next run writes over it. All of this uses only Spark reads and writes.

JDBC: each table replaces a database table, one after another, stopping at the first error.

SQL: stored tables are registered as temporary views and queried with named or positional
parameters through ``spark.sql``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import TABLE_KEYS, WAREHOUSE_DDL, WAREHOUSE_TABLES
from .tables import read_if_stored

_VERSIONS = "_versions"


def cast_to_declared(df: DataFrame, table_name: str, ddl: dict | None = None) -> DataFrame:
    """Cast the columns of ``df`` to the declared warehouse types, in declared order."""
    ddl = ddl or WAREHOUSE_DDL
    return df.select(*[F.col(c).cast(t).alias(c) for c, t, _, _ in ddl[table_name]])


def store_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
    observation: Observation | None = None,
) -> None:
    """Write ``df`` to ``path`` in format ``fmt``, replacing any earlier copy.

    With ``observation`` the rows written are counted during the write itself (no extra job).
    The count is taken after any sort, since a range-partitioned sort samples its input first.
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    if observation is not None:
        df = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true").option("escape", '"')
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_to_warehouse(
    tables: dict[str, DataFrame],
    base_path: str,
    fmt: str = "parquet",
    partition_fact: bool = True,
    sort_by_key: bool = True,
    row_counts: dict[str, int] | None = None,
) -> dict[str, str]:
    """Store each table as ``<base_path>/<name>``, replacing earlier copies; returns the paths.

    Tables are ordered by their declared key before writing. The fact is split into folders by
    ``order_year`` and ``order_month`` when ``partition_fact`` is set, which lets later reports
    prune whole months. When ``row_counts`` is given it receives the rows written per table,
    observed during the writes.
    """
    paths = {}
    for name, df in tables.items():
        path = f"{base_path.rstrip('/')}/{name}"
        keys = TABLE_KEYS.get(name, [])
        obs = Observation(f"rows_{name}") if row_counts is not None else None
        if name == "fact_sales" and partition_fact:
            # Range-partition by month and key: a busy month is split over many write tasks,
            # each task writes few month folders, and rows sit in key order within each file.
            order = ["order_year", "order_month", *keys]
            out = df.repartitionByRange(*order) if sort_by_key else df
            store_table(out, path, fmt, ["order_year", "order_month"], order if sort_by_key else None, obs)
        elif sort_by_key and keys:
            store_table(df.orderBy(*keys), path, fmt, observation=obs)
        else:
            store_table(df, path, fmt, observation=obs)
        if obs is not None:
            row_counts[name] = int(obs.get["rows"])
        paths[name] = path
    return paths


def _recorded_versions(spark: SparkSession, table_path: str) -> list[int]:
    versions = read_if_stored(spark, f"{table_path}/{_VERSIONS}")
    if versions is None:
        return []
    rows = versions.agg(F.max("version")).collect()
    return [] if rows[0][0] is None else [int(rows[0][0])]


def current_version(spark: SparkSession, table_path: str) -> int | None:
    """Highest recorded complete version of a versioned table, or None if it has none."""
    v = _recorded_versions(spark, table_path)
    return v[0] if v else None


def read_versioned(spark: SparkSession, table_path: str) -> DataFrame:
    """The current copy of a versioned table."""
    v = current_version(spark, table_path)
    if v is None:
        raise FileNotFoundError(f"no committed version under {table_path}")
    return spark.read.parquet(f"{table_path}/version={v:06d}")


def replace_versioned(spark: SparkSession, df: DataFrame, table_path: str, check: Callable[[], None] | None = None) -> int:
    """Write ``df`` as the next version of the table and record it; returns the new version.

    ``df`` may read the current version: the new copy goes to its own folder and becomes
    current only once recorded. ``check`` runs between the two; if it raises, the earlier version stays current.
    """
    current = current_version(spark, table_path)
    nxt = 1 if current is None else current + 1
    df.write.mode("overwrite").parquet(f"{table_path}/version={nxt:06d}")
    if check:
        check()
    record = spark.createDataFrame(
        [(nxt,)], T.StructType([T.StructField("version", T.IntegerType(), False)])
    ).withColumn("committed_at", F.current_timestamp())
    record.coalesce(1).write.mode("append").parquet(f"{table_path}/{_VERSIONS}")
    return nxt


def write_jdbc(
    tables: dict[str, DataFrame],
    url: str,
    properties: dict[str, str] | None = None,
    truncate: bool = False,
    table_names: dict[str, str] | None = None,
) -> list[str]:
    """Replace one database table per frame, in order, stopping at the first error.

    With ``truncate=True`` an existing table is emptied rather than dropped, which keeps its
    declared keys, indexes and column types. Returns the tables written.
    """
    written = []
    props = dict(properties or {})
    for name, df in tables.items():
        target = (table_names or {}).get(name, name)
        (
            df.write.mode("overwrite")
            .option("truncate", "true" if truncate else "false")
            .jdbc(url, target, properties=props)
        )
        written.append(target)
    return written


def declare_jdbc(spark: SparkSession, url: str, properties: dict[str, str] | None = None) -> int:
    """Create the warehouse tables that the database lacks, with the declared types; returns their number.

    Text columns get the database's unbounded text type, so that no long value is refused.
    """
    for name in WAREHOUSE_TABLES:
        empty = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t, _, _ in WAREHOUSE_DDL[name]))
        empty.write.mode("ignore").jdbc(url, name, properties=dict(properties or {}))
    return len(WAREHOUSE_TABLES)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read one database table."""
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


def register_warehouse(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Register each stored table as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def warehouse_sql(spark: SparkSession, tables: dict[str, DataFrame], query: str, args: dict | list | None = None) -> DataFrame:
    """Run parameterized SQL over the stored tables (``:name`` or ``?`` markers bound from ``args``)."""
    register_warehouse(spark, tables)
    return spark.sql(query, args=args)


def warehouse_ddl(table_name: str, location: str | None = None, database: str | None = None, ddl: dict | None = None) -> str:
    """``CREATE TABLE IF NOT EXISTS`` statement with the declared column types, stored as Parquet
    (at ``location`` when given); the fact is partitioned by order year and month."""
    ddl = ddl or WAREHOUSE_DDL
    cols = ", ".join(f"{c} {t}{'' if nullable else ' NOT NULL'}" for c, t, nullable, _ in ddl[table_name])
    name = f"{database}.{table_name}" if database else table_name
    part = " PARTITIONED BY (order_year, order_month)" if table_name == "fact_sales" else ""
    loc = f" LOCATION '{location}'" if location else ""
    return f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{part}{loc}"


def declare_warehouse(spark: SparkSession, base_path: str | None = None, database: str | None = None) -> int:
    """Declare the four typed warehouse tables in the catalog if they do not exist.

    Each table is placed at ``<base_path>/<table>`` when ``base_path`` is given. Returns the
    number of statements run. Spark accepts ``NOT NULL`` on these tables but does not enforce
    it, and has no primary keys or indexes; those rules are audited instead by
    ``check_primary_keys`` and ``check_column_contract``.
    """
    statements = 0
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        statements += 1
    for name in WAREHOUSE_TABLES:
        location = f"{base_path.rstrip('/')}/{name}" if base_path else None
        spark.sql(warehouse_ddl(name, location, database))
        statements += 1
    return statements


def compare_stored_frames(
    inputs: dict[str, DataFrame], stored: dict[str, DataFrame], cast_back: bool = False
) -> DataFrame:
    """Per table: rows read back, and whether they equal the input as multisets with the same
    column names and types. Uses two ``exceptAll`` passes, so no side is collected.

    With ``cast_back=True`` the stored columns are first cast to the input types, for stores
    (such as a database) whose own types differ from Spark's (SMALLINT read back as INT).
    """
    spark = next(iter(inputs.values())).sparkSession
    rows = []
    for name, src in inputs.items():
        back = stored[name]
        if cast_back:
            back = back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in src.schema.fields])
        same_schema = [(f.name, f.dataType) for f in src.schema.fields] == [
            (f.name, f.dataType) for f in back.schema.fields
        ]
        same = same_schema and src.exceptAll(back).isEmpty() and back.exceptAll(src).isEmpty()
        rows.append((name, back.count(), bool(same)))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("rows", T.LongType()),
            T.StructField("same", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def compare_stored(spark: SparkSession, inputs: dict[str, DataFrame], paths: dict[str, str]) -> DataFrame:
    """:func:`compare_stored_frames` for tables stored as files, read back with the input schema
    (so partition columns keep their declared types) and in the input column order."""
    stored = {
        n: spark.read.schema(df.schema).parquet(paths[n]).select(*df.columns) for n, df in inputs.items()
    }
    return compare_stored_frames(inputs, stored)


MONTH = ("order_year", "order_month")
_MONTHS = "_months"
_MONTH_LOG = "version long, month string, folder string"


def _month_name() -> Column:
    return F.concat_ws("-", *[F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in MONTH])


def replace_months(spark: SparkSession, df: DataFrame, table_path: str, months: DataFrame | None = None) -> None:
    """Store ``df`` as the new content of ``months`` (year and month pairs; by default those it has rows for).

    Nothing is overwritten: the rows go to a new folder, and one appended file then records which folder
    serves each month, with no folder for a month that has become empty. Readers see the old
    months until then, so ``df`` may read the table itself, and a merge that stopped can be run again.
    """
    folder = f"rows-{uuid.uuid4().hex}"
    # Each month goes to two tasks at least, which keeps its files few, and adaptive execution splits what is still large. Unlike
    # a partitioning by ranges, this takes no sample, for which ``df`` would be computed twice.
    half = F.pmod(F.hash("order_id", "product_id"), F.lit(2))
    named = df.withColumns({"_month": _month_name(), "_half": half}).hint("rebalance", "_month", "_half").drop("_half")
    named.write.partitionBy("_month").parquet(f"{table_path}/{folder}")
    files = spark.read.schema("order_id string").parquet(f"{table_path}/{folder}").inputFiles()
    filled = {f.rsplit("/", 2)[-2].removeprefix("_month=") for f in files}
    changed = filled if months is None else {r[0] for r in months.select(_month_name()).distinct().collect()} | filled
    log = read_if_stored(spark, f"{table_path}/{_MONTHS}")
    last = log.agg(F.max("version")).first()[0] if log is not None else None
    rows = [((last or 0) + 1, m, folder if m in filled else None) for m in sorted(changed)]
    spark.createDataFrame(rows, _MONTH_LOG).coalesce(1).write.mode("append").parquet(f"{table_path}/{_MONTHS}")


def read_months(spark: SparkSession, table_path: str, schema: T.StructType | str) -> DataFrame:
    """The current rows of a table stored by :func:`replace_months`."""
    log = spark.read.schema(_MONTH_LOG).parquet(f"{table_path}/{_MONTHS}")
    latest = log.groupBy("month").agg(F.max_by("folder", "version").alias("folder")).where("folder IS NOT NULL").collect()
    paths = [f"{table_path}/{r.folder}/_month={r.month}" for r in latest]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
