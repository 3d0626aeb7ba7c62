"""The people CSV (``name,age``) and the catalog table built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PEOPLE_SCHEMA = "name STRING, age INT"


def read_people_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the people CSV with a fixed, typed two-column schema.

    The first line of each file is a header and is skipped whatever it
    says; blank lines are skipped.  Fields split on commas outside double
    quotes, quotes are removed and text is kept as written.  Empty fields,
    missing fields and ages that are not a decimal INT become NULL (the
    reader keeps the rest of the row), extra fields are dropped, and a bad
    line never fails the read.
    """
    return (spark.read.schema(PEOPLE_SCHEMA)
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .option("enforceSchema", True)
            .csv(path))


def bucket_aligned_partitions(spark: SparkSession, buckets: int) -> int:
    """A task count that is a multiple of ``buckets``.

    Hash-partitioning into a multiple of the bucket count sends every row
    of a bucket to tasks that hold only that bucket, so each task writes
    one file instead of one per bucket, while the write still uses as many
    tasks as the cluster offers.
    """
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), buckets)
    return buckets * (tasks // buckets)


def create_bucketed_table(df: DataFrame, name: str, location: str, buckets: int = 20,
                          column: str = "age") -> None:
    """Create table ``name`` at ``location``, hashed into ``buckets`` on ``column``.

    Fails without writing when the table already exists.  The table is
    external (its files live at ``location``), so the data outlives the
    session and :func:`open_bucketed_table` can register it again.

    Each bucket is written by several tasks, chosen by a hash of the whole
    row, so a value that many rows share is spread over them.
    """
    spark = df.sparkSession
    tasks = bucket_aligned_partitions(spark, buckets)
    part = F.pmod(F.xxhash64(*df.columns), F.lit(max(4, tasks // buckets)))
    (df.repartition(tasks, F.pmod(F.hash(column), F.lit(buckets)), part)
     .write.format("parquet").bucketBy(buckets, column)
     .mode("errorifexists").option("path", location).saveAsTable(name))


def open_bucketed_table(spark: SparkSession, name: str, location: str, schema: str = PEOPLE_SCHEMA,
                        buckets: int = 20, column: str = "age") -> DataFrame:
    """Read table ``name``, registering it from ``location`` when the catalog lacks it.

    A session catalog without a persistent metastore forgets tables when
    the application ends; registering the stored files again with the same
    bucket definition restores the table, buckets included.
    """
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet "
                  f"CLUSTERED BY ({column}) INTO {buckets} BUCKETS LOCATION '{location}'")
    return spark.read.table(name)


def count_per_bucket_key(table: DataFrame, column: str = "age", name: str = "people") -> DataFrame:
    """Rows per value of the bucket column; NULL is one group.

    On a table bucketed by ``column`` the aggregation reads each bucket in
    one task and needs no shuffle.
    """
    return table.groupBy(column).agg(F.count(F.lit(1)).alias(name))
