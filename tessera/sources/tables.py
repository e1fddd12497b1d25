"""Reading and writing the named Parquet layers and result tables."""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_layer(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read layer ``name`` (one Parquet file or folder) from ``data_dir``.

    Selecting ``columns`` here keeps the scan's ReadSchema narrow.
    """
    path = os.path.join(data_dir, f"{name}.parquet")
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def table_location(spark: SparkSession, name: str) -> str:
    """Storage folder of a named table: ``<warehouse>/<name>``, or
    ``<warehouse>/<database>.db/<name>`` outside the default database."""
    wh = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    db = spark.catalog.currentDatabase()
    return f"{wh}/{name}" if db == "default" else f"{wh}/{db}.db/{name}"


def table_folder(spark: SparkSession, name: str) -> str:
    """The folder that a registered table reads now."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_qualified(spark, name)}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def _qualified(spark: SparkSession, name: str) -> str:
    """With its database, so that a temporary view of the same name is not meant."""
    return f"`{spark.catalog.currentDatabase()}`.`{name}`"


def point_table(spark: SparkSession, name: str, folder: str, fmt: str = "parquet") -> None:
    """Let the table's name stand for the files in ``folder``.

    Earlier folders stay, as frames and other sessions may still read them.
    When jobs write one table at the same time, each keeps its own rows and
    the last to finish gives the name its meaning."""
    table = _qualified(spark, name)
    for attempt in range(20):
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        try:
            spark.sql(f"CREATE TABLE {table} USING {fmt} LOCATION '{folder}'")
            return
        except AnalysisException as e:  # another job was faster
            if "ALREADY_EXISTS" not in str(e) or attempt == 19:
                raise


def save_table(df: DataFrame, name: str, fmt: str = "parquet", path: str | None = None) -> DataFrame:
    """Write a named table's new rows and schema; returns a frame over them.

    Every call writes to a new folder below ``path`` (the table's folder in the
    warehouse by default) and then points the name at it. So nothing that is
    still being read or written is overwritten, and the returned frame keeps
    its rows whatever is saved later."""
    spark = df.sparkSession
    folder = f"{path or table_location(spark, name)}/{uuid.uuid4().hex}"
    df.write.format(fmt).save(folder)
    point_table(spark, name, folder, fmt)
    return spark.read.format(fmt).schema(df.schema).load(folder)
