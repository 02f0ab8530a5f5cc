"""The label vocabulary: named groups of labels.

The vocabulary is a fixed dimension (a handful of groups, a few hundred labels).
Two of its groups drive row filters: the clothing objects and the sport
objects. They are groups, not label ``TYPE`` values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLOTHING_GROUP = "object_detection_clothing"
SPORT_GROUP = "object_detection_sport"


def vocabulary_groups(vocabulary: DataFrame) -> DataFrame:
    """One row per distinct (group_name, LABEL_NAME); values kept exactly."""
    return (
        vocabulary.select("group_name", F.explode("labels").alias("LABEL_NAME"))
        .where(F.col("LABEL_NAME").isNotNull())
        .distinct()
    )


def read_vocabulary_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON object ``{group: [labels...]}`` into (group_name, labels) rows."""
    raw = spark.read.text(path, wholetext=True)
    parsed = raw.select(F.from_json("value", "map<string,array<string>>").alias("groups"))
    return parsed.select(F.explode("groups").alias("group_name", "labels"))


def group_map(vocabulary: DataFrame) -> dict[str, list[str]]:
    """Every group's distinct labels in one pass over the (small, fixed) vocabulary."""
    rows = vocabulary_groups(vocabulary).collect()
    groups: dict[str, list[str]] = {}
    for r in rows:
        groups.setdefault(r.group_name, []).append(r.LABEL_NAME)
    return {g: sorted(labels) for g, labels in groups.items()}
