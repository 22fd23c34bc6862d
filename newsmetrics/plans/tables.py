"""Catalog tables: namespaces, atomic replacement, batch appends and clean-up.

A table ``namespace.table`` is a view on its current *version*, a Parquet table
of its own named ``namespace.table__v<tag>``.  Replacing a table writes a new
version and then turns the view to it in one catalog call, so at any moment,
whatever fails or dies, the name shows either all old rows or all new ones.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsmetrics.schemas import conform

#: Versions written by this process, which it may drop once they are replaced.
_WRITTEN: set[str] = set()


def _split(name: str) -> tuple[str, str]:
    if "." not in name:
        raise ValueError(f"table name must be namespace.table, got {name!r}")
    ns, tbl = name.rsplit(".", 1)
    return ns, tbl


def _quote(ident: str) -> str:
    return ".".join(f"`{p}`" for p in ident.split("."))


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if it is missing; an existing one is left as it is."""
    if spark.catalog.databaseExists(namespace):
        return
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(namespace)}{loc}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def current_version(spark: SparkSession, name: str) -> str | None:
    """The Parquet table that holds the rows of ``name``; None if nothing has that name.

    A table that was not stored by this module is its own version.
    """
    if not table_exists(spark, name):
        return None
    described = spark.sql(f"DESCRIBE FORMATTED {_quote(name)}").where(F.col("col_name") == "View Text").collect()
    return ".".join(re.findall("`([^`]+)`", described[0]["data_type"])) if described else name


def _new_version(name: str) -> str:
    version = f"{name}__v{uuid.uuid4().hex[:12]}"
    _WRITTEN.add(version)
    return version


def _show(spark: SparkSession, name: str, version: str) -> None:
    """Let ``name`` show the rows of ``version``; this is the one step that readers notice."""
    # ALTER VIEW is a single catalog call; CREATE OR REPLACE VIEW would drop the view first.
    how = "ALTER" if table_exists(spark, name) else "CREATE"
    spark.sql(f"{how} VIEW {_quote(name)} AS SELECT * FROM {_quote(version)}")


def ensure_table(spark: SparkSession, name: str, schema: T.StructType,
                 partition_by: Sequence[str] = (), dynamic_partitions: bool = False) -> None:
    """Create an empty table with ``schema`` if it is missing.

    An existing table is left alone and its schema is not compared.
    ``dynamic_partitions`` is as in ``replace_table``.
    """
    if table_exists(spark, name):
        return
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
    writer = spark.createDataFrame([], nullable).write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    version = _new_version(name)
    writer.saveAsTable(version)
    _show(spark, name, version)


def recreate_table(spark: SparkSession, name: str, schema: T.StructType,
                   partition_by: Sequence[str] = ()) -> None:
    """Drop the table if present and create it empty with ``schema``."""
    drop_table(spark, name)
    ensure_table(spark, name, schema, partition_by)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table with its rows; a missing one is not an error."""
    version = current_version(spark, name)
    if version and version != name:
        spark.sql(f"DROP VIEW IF EXISTS {_quote(name)}")
    spark.sql(f"DROP TABLE IF EXISTS {_quote(version or name)}")


def drop_namespace(spark: SparkSession, namespace: str) -> None:
    """Drop a namespace with all its tables; a missing one is not an error."""
    spark.sql(f"DROP DATABASE IF EXISTS {_quote(namespace)} CASCADE")


def cluster_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by their table partition before a partitioned write.

    Without this every task writes one file into every partition it holds
    rows for.  Adaptive execution splits a partition value with many rows over
    several tasks, so the largest one never ends up in a single task.
    """
    return df.hint("rebalance", *[F.col(c) for c in partition_by]) if partition_by else df


def replace_table(df: DataFrame, name: str, schema: T.StructType | None = None,
                  partition_by: Sequence[str] = (), dynamic_partitions: bool = False) -> int:
    """Replace the contents of table ``name`` with ``df``; return the stored row count.

    With ``schema`` the rows are first held to it (types, order, required
    columns).  The rows become a new version; only when that is complete does
    ``name`` show it.  The version before is dropped if this process wrote it;
    one left by an earlier application stays for its owner to drop, as does a
    version whose writer died.  A table that was not stored by this module is
    never replaced.
    ``dynamic_partitions=True`` stores the table so that later overwrites
    replace only the partitions they write, whatever the session settings.
    """
    spark = df.sparkSession
    ensure_namespace(spark, _split(name)[0])
    old = current_version(spark, name)
    if old == name:
        raise ValueError(f"{name} is a table of its own; drop it or choose another name")
    rows = conform(df, schema, name) if schema is not None else df
    if partition_by:
        rows = cluster_for_write(rows, partition_by)
    writer = rows.write.format("parquet").mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    version = _new_version(name)
    try:
        writer.saveAsTable(version)
        _show(spark, name, version)
    except Exception:
        if current_version(spark, name) != version:
            drop_table(spark, version)
        raise
    if old in _WRITTEN:
        drop_table(spark, old)
    return stored_count(spark, name)


def insert_batch(df: DataFrame, name: str, schema: T.StructType | None = None) -> None:
    """Append ``df`` to the existing table ``name`` in one batch.

    The table must already exist (appending to a missing table is an error).
    Rows are held to ``schema`` when given, else to the table's own schema,
    and matched to its columns by name.
    """
    spark = df.sparkSession
    version = current_version(spark, name)
    if version is None:
        raise ValueError(f"table {name} does not exist")
    target = spark.table(version).schema
    rows = conform(df, schema or target, name)
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in target.fields])
    rows.write.insertInto(version, overwrite=False)


def overwrite_partitions(df: DataFrame, name: str) -> None:
    """Replace the partitions of ``name`` that ``df`` has rows in; others are not written.

    The table must have been stored with ``dynamic_partitions``.
    """
    spark = df.sparkSession
    version = current_version(spark, name)
    target = spark.table(version).schema
    parts = [c.name for c in spark.catalog.listColumns(version) if c.isPartition]
    ordered = df.select(*[F.col(f.name).cast(f.dataType) for f in target.fields])
    cluster_for_write(ordered, parts).write.insertInto(version, overwrite=True)
    # Later reads in this session must list the rewritten partitions afresh.
    spark.catalog.refreshTable(version)


def newest_layer(rows: DataFrame, keys: Sequence[str], layer: str) -> DataFrame:
    """Of each key only the rows of its greatest ``layer``.

    Tables that grow by layers are never rewritten: a change appends the whole
    new content of the keys it touches, with a greater layer.
    """
    newest = rows.groupBy(*keys).agg(F.max(layer).alias(layer))
    return rows.join(newest, [*keys, layer], "left_semi")


def stored_count(spark: SparkSession, name: str) -> int:
    """Row count of a stored table."""
    return spark.table(name).count()


def row_counts(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """One row per table: (table_name, total); a missing table is an error."""
    frames = [spark.table(n).agg(F.count(F.lit(1)).alias("total"))
              .select(F.lit(n).alias("table_name"), "total") for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
