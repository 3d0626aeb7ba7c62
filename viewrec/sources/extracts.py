"""Interaction extracts: per-visitor, per-item view counts as four strings.

The extracts are exchanged as headed CSV folders (``_uid,_type,_nid,_views``)
and read back by position with a fixed all-string schema, so a stray line or
an odd count never changes the column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrec.workspace import table_path

INTERACTION_COLUMNS = ("_uid", "_type", "_nid", "_views")
INTERACTION_SCHEMA = "_uid STRING, _type STRING, _nid STRING, _views STRING"


def read_interaction_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one headed extract CSV folder by position as four strings.

    The header line of each file is skipped; an empty field reads as NULL;
    text is neither trimmed nor cast.
    """
    return (spark.read.schema(INTERACTION_SCHEMA)
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .csv(path))


def write_interaction_csv(df: DataFrame, path: str) -> None:
    """Write an extract as a headed CSV folder, replacing earlier output.

    ``_views`` is written as text whatever its type; NULL becomes an empty
    field and text keeps its surrounding spaces.
    """
    (df.select(*[F.col(c).cast("string").alias(c) for c in INTERACTION_COLUMNS])
     .write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_extract_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The library and community extracts stored as Parquet tables."""
    lib = spark.read.parquet(table_path(data_dir, "extract_library")).select(*INTERACTION_COLUMNS)
    com = spark.read.parquet(table_path(data_dir, "extract_community")).select(*INTERACTION_COLUMNS)
    return lib, com


def append_extracts(library: DataFrame, community: DataFrame) -> DataFrame:
    """Append the two extracts by position; repeated lines stay, counts are not summed."""
    return library.select(*INTERACTION_COLUMNS).unionAll(community.select(*INTERACTION_COLUMNS))
