"""Shuffles get partitions in proportion to the tables that are read."""

from trendlift.session import partition_for

NUMBER, SIZE = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_large_tables_get_more_and_smaller_partitions(spark):
    before = {name: spark.conf.get(name) for name in (NUMBER, SIZE)}
    try:
        spark.conf.set(NUMBER, 8)
        spark.conf.set(SIZE, "128MB")
        partition_for(spark, 1 << 20)
        assert spark.conf.get(NUMBER) == "8" and int(spark.conf.get(SIZE).rstrip("b")) == 16 << 20
        partition_for(spark, 6 << 30)
        assert spark.conf.get(NUMBER) == "2048"
        spark.conf.set(SIZE, "8m")
        partition_for(spark, 3 << 30)
        assert spark.conf.get(NUMBER) == "2048" and spark.conf.get(SIZE) == "8m"
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
