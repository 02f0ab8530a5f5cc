"""Read tables and queries from a SQL warehouse over JDBC, and snapshot tables to Parquet.

Reads run on the executors. A table is split into ``num_partitions`` range
slices of a numeric column (bounds fetched with one MIN/MAX query), so large
tables stream in parallel instead of through one connection; without a
partition column the read is a single task. A free-form query is pushed to
the database as a derived table, so it can be split the same way.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from trendlift.sources.storage import write_table


def _reader(spark: SparkSession, url: str, properties: Mapping[str, str] | None):
    reader = spark.read.format("jdbc").option("url", url).option("preferTimestampNTZ", "true")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def column_bounds(
    spark: SparkSession, url: str, source: str, column: str, properties: Mapping[str, str] | None = None
) -> tuple[int | None, int | None]:
    """MIN and MAX of a numeric column of a table or ``(query) alias`` source, run by the database."""
    row = _reader(spark, url, properties).option(
        "query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {source}"
    ).load().first()
    return (row[0], row[1]) if row else (None, None)


def read_source(
    spark: SparkSession,
    url: str,
    source: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 64,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a table (or a ``(query) alias`` derived table) whole, split by ``partition_column``."""
    reader = _reader(spark, url, properties).option("dbtable", source).option("fetchsize", fetch_size)
    if partition_column:
        lo, hi = column_bounds(spark, url, source, partition_column, properties)
        if lo is not None and hi is not None and hi > lo:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", int(lo))
                .option("upperBound", int(hi) + 1)
                .option("numPartitions", num_partitions)
            )
    return reader.load()


def warehouse_query(
    spark: SparkSession,
    url: str,
    sql: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 64,
) -> DataFrame:
    """Run ``sql`` inside the warehouse and return its rows with the column names it reports."""
    if partition_column:
        return read_source(spark, url, f"({sql}) q", properties, partition_column, num_partitions)
    return _reader(spark, url, properties).option("query", sql).load()


MART_TABLES = ("MART_AUTHORS", "MART_AUTHORS_SEGMENTATIONS", "MART_IMAGES_OF_POSTS", "MART_IMAGES_LABELS")
# Columns that split each mart table into parallel range reads.
MART_PARTITION_COLUMNS = {
    "MART_AUTHORS": "AUTHORID",
    "MART_AUTHORS_SEGMENTATIONS": "AUTHORID",
    "MART_IMAGES_OF_POSTS": "IMAGE_ID",
    "MART_IMAGES_LABELS": "IMAGE_ID",
}


def snapshot_tables(
    spark: SparkSession,
    url: str,
    out: str,
    tables: Sequence[str] = MART_TABLES,
    properties: Mapping[str, str] | None = None,
    partition_columns: Mapping[str, str] | None = None,
    num_partitions: int = 64,
) -> DataFrame:
    """Copy each table whole to ``<out>/<table in lower case>``, replacing earlier copies.

    Returns (table_name, row_count, column_count) of what was written, counted
    from the written copies. The first slice of a range-split read also takes
    the rows whose split column is null.
    """
    columns = dict(MART_PARTITION_COLUMNS if partition_columns is None else partition_columns)
    summary = []
    for table in tables:
        column = columns.get(table)
        df = read_source(spark, url, table, properties, column, num_partitions)
        path = f"{out.rstrip('/')}/{table.lower()}"
        write_table(df, path)
        written = spark.read.parquet(path)
        summary.append((table.lower(), written.count(), len(written.columns)))
    return spark.createDataFrame(summary, "table_name string, row_count bigint, column_count int")
