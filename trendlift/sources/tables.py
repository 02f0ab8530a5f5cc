"""Read the raw panel tables and check that they carry the columns the jobs need.

A table is found either as a single Parquet file ``<base>/<name>.parquet`` or as
a Parquet dataset folder ``<base>/<name>`` (the form the snapshot job writes).
Only the columns a job uses are required; other columns pass through.
Column pruning and filters still reach the Parquet scan, because the checks
here only look at the schema and add casts where the stored type differs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlift.session import partition_for

# Columns each raw table must provide, with the type the jobs compute in.
REQUIRED_COLUMNS: dict[str, dict[str, T.DataType]] = {
    "mart_authors": {"AUTHORID": T.LongType(), "NB_FOLLOWERS": T.DoubleType()},
    "mart_authors_segmentations": {"AUTHORID": T.LongType(), "NB_FOLLOWERS": T.StringType()},
    "mart_images_of_posts": {
        "IMAGE_ID": T.LongType(),
        "POST_ID": T.LongType(),
        "AUTHORID": T.LongType(),
        "POST_PUBLICATION_DATE": T.TimestampNTZType(),
        "POST_CAPTION": T.StringType(),
        "NB_LIKES": T.LongType(),
        "COMMENT_COUNT": T.LongType(),
    },
    "mart_images_labels": {"IMAGE_ID": T.LongType(), "TYPE": T.StringType(), "LABEL_NAME": T.StringType()},
    "label_vocabulary": {"group_name": T.StringType(), "labels": T.ArrayType(T.StringType())},
    "analyst_cohorts": {"AUTHORID": T.LongType(), "trend_name": T.StringType()},
}

# Index column that pandas adds when it saves a filtered frame.
_PANDAS_INDEX = "__index_level_0__"

# Type changes that are accepted and cast on read.
_WIDENING = (
    (T.IntegerType, T.LongType),
    (T.ShortType, T.LongType),
    (T.ByteType, T.LongType),
    (T.FloatType, T.DoubleType),
    (T.DecimalType, T.DoubleType),
    (T.LongType, T.DoubleType),
    (T.IntegerType, T.DoubleType),
    (T.TimestampType, T.TimestampNTZType),
    (T.DateType, T.TimestampNTZType),
    (T.StringType, T.TimestampNTZType),
    (T.DecimalType, T.StringType),
    (T.DoubleType, T.StringType),
    (T.LongType, T.StringType),
)


class SchemaError(ValueError):
    """A table lacks a required column or stores it in an unusable type."""


def _read_parquet(spark: SparkSession, base: str, name: str) -> DataFrame:
    base = base.rstrip("/")
    try:
        return spark.read.parquet(f"{base}/{name}.parquet")
    except AnalysisException:
        return spark.read.parquet(f"{base}/{name}")


def conform(df: DataFrame, required: dict[str, T.DataType], table: str = "table") -> DataFrame:
    """Check ``required`` columns exist and cast accepted variants to the expected type.

    Extra columns are kept in place; the pandas index column is dropped.
    """
    if _PANDAS_INDEX in df.columns:
        df = df.drop(_PANDAS_INDEX)
    fields = {f.name: f.dataType for f in df.schema.fields}
    casts = {}
    for column, wanted in required.items():
        if column not in fields:
            raise SchemaError(f"{table}: missing required column {column!r}; has {sorted(fields)}")
        have = fields[column]
        if have == wanted:
            continue
        if any(isinstance(have, a) and isinstance(wanted, b) for a, b in _WIDENING):
            casts[column] = F.col(column).cast(wanted)
            continue
        if isinstance(have, T.LongType) and isinstance(wanted, T.TimestampNTZType):
            # Nanosecond Parquet timestamps (as pandas writes them) arrive as
            # bigint nanoseconds when spark.sql.legacy.parquet.nanosAsLong is on.
            casts[column] = F.timestamp_micros(F.floor(F.col(column) / 1000)).cast(wanted)
            continue
        raise SchemaError(f"{table}: column {column!r} is {have.simpleString()}, expected {wanted.simpleString()}")
    return df.withColumns(casts) if casts else df


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table by name and conform it to the required columns."""
    df = _read_parquet(spark, base, name)
    partition_for(spark, df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return conform(df, REQUIRED_COLUMNS.get(name, {}), name)


class PanelTables:
    """Lazy accessors for the panel tables below one folder.

    Each property reads its table on first use; nothing is scanned until an
    action runs, so unused tables cost nothing.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    @property
    def authors(self) -> DataFrame:
        return self.table("mart_authors")

    @property
    def segmentations(self) -> DataFrame:
        return self.table("mart_authors_segmentations")

    @property
    def posts(self) -> DataFrame:
        return self.table("mart_images_of_posts")

    @property
    def labels(self) -> DataFrame:
        return self.table("mart_images_labels")

    @property
    def vocabulary(self) -> DataFrame:
        return self.table("label_vocabulary")

    @property
    def cohorts(self) -> DataFrame:
        return self.table("analyst_cohorts")
