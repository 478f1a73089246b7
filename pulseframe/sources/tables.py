"""Reading input tables and publishing result tables.

Published tables are Parquet folders registered in the session catalog. Each publish writes
into a new folder under the warehouse root and only then points the catalog entry at it, so a
failed write never leaves a half-written table and readers of the previous version keep
working. Nothing is deleted: earlier versions stay in place for a retention job to clear.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Name of the raw records table, as the ingest job publishes it.
RAW_TABLE = "write2bronze"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table from a folder holding ``<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """A published table by name, the same as ``SELECT *`` over it."""
    return spark.table(qualified_name(name, database))


def qualified_name(name: str, database: str | None = None) -> str:
    quoted = f"`{name.replace('`', '``')}`"
    return f"`{database}`.{quoted}" if database else quoted


def default_warehouse(spark: SparkSession) -> str:
    """The session's warehouse folder, where published tables go unless told otherwise."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_version_path(root: str, name: str) -> str:
    """A folder for one new version of ``name``, unique across runs."""
    token = f"v{time.strftime('%Y%m%d%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"
    return f"{root.rstrip('/')}/{name}/{token}"


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema,
    comment: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Points the catalog entry ``name`` at Parquet files in ``path`` with ``schema``.

    An entry with the same columns and comment is moved to the new files in one step, so readers
    always find the table. Otherwise the entry is dropped and made anew; as the tables are external,
    that never removes data. A managed table is refused, since dropping it would delete its files.
    """
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qname = qualified_name(name, database)
    if spark.catalog.tableExists(qname):
        if spark.catalog.getTable(qname).tableType == "MANAGED":
            raise ValueError(f"{name} is a managed table; rename or drop it before publishing under its name")
        columns = lambda fields: [(f.name, f.dataType) for f in fields]
        if columns(spark.table(qname).schema) == columns(schema) and (table_comment(spark, name, database) or "") == (comment or ""):
            spark.sql(f"ALTER TABLE {qname} SET LOCATION '{path}'")
            spark.catalog.refreshTable(qname)
            return spark.table(qname)
        spark.sql(f"DROP TABLE {qname}")
    spark.catalog.createTable(
        f"{database}.{name}" if database else name,
        path=path,
        source="parquet",
        schema=schema,
        description=comment if comment is not None else "",
    )
    return spark.table(qname)


def write_table(
    df: DataFrame,
    name: str,
    *,
    root: str | None = None,
    comment: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Materialises ``df`` as the published table ``name`` with ``comment``.

    Returns the table as now stored.
    """
    spark = df.sparkSession
    root = root or default_warehouse(spark)
    path = new_version_path(root, name)
    df.write.mode("errorifexists").parquet(path)
    return register_table(spark, name, path, df.schema, comment, database)


def table_comment(spark: SparkSession, name: str, database: str | None = None) -> str | None:
    """The comment stored with a published table, or None."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_name(name, database)}").collect()
    for r in rows:
        if r[0] == "Comment":
            return r[1]
    return None
