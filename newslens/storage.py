"""Where jobs keep their tables and checkpoints.

Jobs never invent machine-local scratch folders: every table they write goes under a
root taken from the session.  ``spark.newslens.warehouse`` wins when it is set;
otherwise the shared ``spark.checkpoint.dir`` of the cluster is used.  One of the two
must be configured.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.newslens.warehouse"
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder named by the session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = None
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        # Unset (a local session): use a folder inside the session's own warehouse
        # directory and register it, so that DataFrame.checkpoint() works as well.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = posixpath.join(warehouse, "_checkpoints")
        if context is not None:
            context.setCheckpointDir(root)
    return root


def warehouse_root(spark: SparkSession) -> str:
    """Root folder under which jobs write their tables."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root
    return posixpath.join(checkpoint_root(spark), "newslens-warehouse")


def fresh_table_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run's copy of table ``name``."""
    return posixpath.join(warehouse_root(spark), name, f"run-{uuid.uuid4().hex}")


def fresh_checkpoint_path(spark: SparkSession, name: str) -> str:
    """A new folder for a streaming query's checkpoint."""
    return posixpath.join(checkpoint_root(spark), "newslens-streams", name, uuid.uuid4().hex)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite") -> None:
    """Write ``df`` as snappy Parquet, optionally partitioned.

    A task writes the files of up to 16 partitions side by side, so that it needn't sort its rows
    by partition first.
    """
    writer = df.write.mode(mode).option("compression", "snappy")
    if not partition_by:
        writer.parquet(path)
        return
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES_CONF)
    conf.set(OPEN_FILES_CONF, "16")
    try:
        writer.partitionBy(*partition_by).parquet(path)
    finally:
        conf.set(OPEN_FILES_CONF, before)


def materialize(df: DataFrame, name: str, partition_by: list[str] | None = None,
                path: str | None = None) -> DataFrame:
    """Write ``df`` as a table and return the table read back.

    Reading the written files cuts the lineage, so later stages and retries start from
    durable data instead of recomputing the whole plan after a lost executor.
    """
    spark = df.sparkSession
    target = path or fresh_table_path(spark, name)
    write_parquet(df, target, partition_by)
    return spark.read.parquet(target)


VERSION_COLUMN = "snapshot"


def latest_snapshot(spark: SparkSession, table_dir: str) -> tuple[DataFrame | None, int]:
    """The newest snapshot of a versioned table and its number (None, 0 when absent).

    A versioned table is a folder partitioned by ``snapshot``; each write adds the next
    snapshot, so readers never see a half-written version and a rerun never reads the
    files it is replacing.
    """
    from pyspark.errors import AnalysisException

    try:
        all_versions = spark.read.parquet(table_dir)
    except AnalysisException as error:
        # No folder yet, or one without files; any other error must not restart the table.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None, 0
    if VERSION_COLUMN not in all_versions.columns:
        return None, 0
    top = all_versions.agg({VERSION_COLUMN: "max"}).first()[0]
    if top is None:
        return None, 0
    snap = all_versions.where(all_versions[VERSION_COLUMN] == top).drop(VERSION_COLUMN)
    return snap, int(top)


def upsert(new: DataFrame, table_dir: str, merge) -> DataFrame:
    """Merge ``new`` into the versioned table at ``table_dir`` and return the new snapshot.

    ``merge(existing, new)`` returns the merged rows (``existing`` may be None).
    """
    from pyspark.sql import functions as F

    spark = new.sparkSession
    existing, version = latest_snapshot(spark, table_dir)
    merged = merge(existing, new)
    target = posixpath.join(table_dir, f"{VERSION_COLUMN}={version + 1}")
    write_parquet(merged, target)
    return spark.read.parquet(target).select(*[F.col(c) for c in merged.columns])


def save_by_format(df: DataFrame, path: str, default: str = "csv") -> str:
    """Write ``df`` in the format named by the path's extension (.csv, .parquet, .json /
    .jsonl for JSON lines), ``default`` otherwise; returns the format used."""
    ext = posixpath.splitext(path)[1].lower().lstrip(".")
    fmt = {"csv": "csv", "parquet": "parquet", "json": "json", "jsonl": "json"}.get(ext, default)
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.format(fmt).save(path)
    return fmt


def rewrite_partitioned(spark: SparkSession, source: str, target: str, where: str | None = None,
                        partition_by: list[str] | None = None) -> DataFrame:
    """Rewrite a Parquet table with an optional filter (pushed into the scan) and new
    partition columns; returns the rewritten table."""
    df = spark.read.parquet(source)
    if where:
        df = df.where(where)
    write_parquet(df, target, partition_by)
    return spark.read.parquet(target)
