"""Parquet sinks and the trend-set store.

Every write replaces its target whole (``mode("overwrite")``): Spark's output
committer stages task files and publishes them at job commit, and a rerun
after a stop overwrites any partial copy, so a rerun always ends clean.

A *trend set* is one folder holding one stored cohort per trend
(``<set>/trend_name=<name>/part-*.parquet``), written in one job. The trend
name is taken back from storage as text, so names such as '007', 'a b',
'x+y' and 'gorpcore ' (trailing space) survive the round trip. Names that no
file can have, or that Spark would take for a hidden file, are stored with the
offending characters as percent codes (``stored_name``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COHORT_SCHEMA = "AUTHORID bigint, trend_name string"
# Tasks (and so files) per trend when a trend set is written.
WRITE_SPLITS = 8
# Characters that a name is stored without, and their codes; those of a dot or underscore serve at the start only.
_CODES = {"/": "%2F", ":": "%3A", ".": "%2E", "_": "%5F"}
_EMPTY = "%00"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet dataset at ``path``, replacing any earlier copy.

    Labelled posts repeat a caption for every label, which Zstandard packs far smaller than Snappy.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return the written table, cutting the lineage."""
    write_table(df, path)
    return spark.read.parquet(path)


def stored_name(name: Column) -> Column:
    """A trend's name as part of a path; other names than those described above stay as they are."""
    codes = "|".join(code[1:] for code in [*_CODES.values(), "%25", _EMPTY])
    safe = F.regexp_replace(name, f"%(?={codes})", "%25")
    for character in "/:":
        safe = F.replace(safe, F.lit(character), F.lit(_CODES[character]))
    for character in "._":
        safe = F.when(safe.startswith(character), F.concat(F.lit(_CODES[character]), F.substring(safe, 2, 1 << 30))).otherwise(safe)
    return F.when(name == "", _EMPTY).otherwise(safe)


def name_from_storage(stored: Column) -> Column:
    """The name that ``stored_name`` has made ``stored`` from."""
    name = stored
    for character, code in [*_CODES.items(), ("%", "%25")]:
        name = F.replace(name, F.lit(code), F.lit(character))
    return F.when(stored == _EMPTY, "").otherwise(name)


def write_trend_set(cohorts: DataFrame, path: str) -> None:
    """Store cohorts (trend_name, AUTHORID, ...) as one stored cohort per trend.

    The whole set is replaced, so a trend from an earlier run that is absent
    now never comes back. Rows are clustered by trend and a small hash of the
    author before the write: each trend lands in at most ``WRITE_SPLITS``
    files, and a trend holding most members is still written by several tasks.
    """
    rows = cohorts.select("AUTHORID", "trend_name", *[c for c in cohorts.columns if c not in ("AUTHORID", "trend_name")])
    split = F.pmod(F.xxhash64("AUTHORID"), F.lit(WRITE_SPLITS))
    rows = rows.withColumn("trend_name", stored_name(F.col("trend_name"))).repartition("trend_name", split).sortWithinPartitions("trend_name")
    write_table(rows, path, partition_by=["trend_name"])


def read_trend_set(spark: SparkSession, path: str, schema: str = COHORT_SCHEMA) -> DataFrame:
    """Read every stored cohort of a trend set; the trend name comes from storage, as text.

    A missing or empty folder gives an empty table.
    """
    try:
        stored = spark.read.schema(schema).option("basePath", path).parquet(path)
        return stored.withColumn("trend_name", name_from_storage(F.col("trend_name")))
    except Exception as err:  # a missing folder reads as no cohorts
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_trend_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read flat cohort files ``<folder>/<trend>.parquet``, naming each trend after its file."""
    raw = spark.read.schema("AUTHORID bigint").option("pathGlobFilter", "*.parquet").parquet(folder)
    name = F.regexp_replace(F.col("_metadata.file_name"), r"\.parquet$", "")
    # File names arrive URL-encoded ('a%20b'); protect '+' before decoding.
    name = name_from_storage(F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))))
    return raw.select(F.col("AUTHORID").cast("bigint"), name.alias("trend_name"))


def write_trend_files(cohorts: DataFrame, folder: str, name: str) -> None:
    """Write one flat file ``<folder>/<trend>.parquet`` per value of the column ``name``, replacing the whole folder.

    The other columns are stored. Spark writes one folder per trend; its only
    file is then moved up.
    """
    from urllib.parse import unquote

    spark = cohorts.sparkSession
    write_table(cohorts.withColumn(name, stored_name(F.col(name))).repartition(name), folder, partition_by=[name])
    hadoop = spark._jvm.org.apache.hadoop.fs
    root = hadoop.Path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    for written in fs.globStatus(hadoop.Path(root, f"{name}=*/*.parquet")):
        own = written.getPath().getParent()
        trend = unquote(own.getName().split("=", 1)[1])
        if not fs.rename(written.getPath(), hadoop.Path(root, f"{trend}.parquet")):
            raise OSError(f"could not name the file of trend {trend!r}")
        fs.delete(own, False)


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet below the shared folder and return the written table.

    Used where a plan reads an intermediate result more than once: lineage is
    cut (a lost executor recomputes nothing before this point) and later reads
    get column pruning and vectorized scans. Each call writes a fresh folder.
    """
    import uuid

    from trendlift.session import work_path

    spark = df.sparkSession
    return write_and_read(spark, df, work_path(spark, "stages", f"{name}-{uuid.uuid4().hex}"))
