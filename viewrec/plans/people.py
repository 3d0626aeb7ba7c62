"""People CSV jobs: typed read, Parquet round trip, bucketed table, line checks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrec.sources.people import (
    PEOPLE_SCHEMA, count_per_bucket_key, create_bucketed_table, open_bucketed_table, read_people_csv,
)
from viewrec.workspace import table_path

PEOPLE_BUCKETS = 20
BUCKET_COLUMN = "age"


def csv_to_parquet(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Write the names of the people CSV to a Parquet folder (replacing it) and read it back."""
    read_people_csv(spark, csv_path).select("name").write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def csv_to_bucketed_table(spark: SparkSession, csv_path: str, location: str,
                          name: str = "people") -> DataFrame:
    """Load the people CSV into table ``name`` (20 buckets on age), then read it by name."""
    create_bucketed_table(read_people_csv(spark, csv_path), name, location, PEOPLE_BUCKETS, BUCKET_COLUMN)
    return spark.read.table(name)


def create_table_once(spark: SparkSession, csv_path: str, location: str, name: str = "people") -> DataFrame:
    """Create the people table, then show that a second create is refused.

    The second attempt writes the same rows with age + 1; it must raise
    and leave the first contents in place.  Returns the table as read
    afterwards.
    """
    people = read_people_csv(spark, csv_path)
    create_bucketed_table(people, name, location, PEOPLE_BUCKETS, BUCKET_COLUMN)
    try:
        create_bucketed_table(people.withColumn("age", F.col("age") + 1), name, location,
                              PEOPLE_BUCKETS, BUCKET_COLUMN)
    except AnalysisException as err:
        if err.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
            raise
    else:
        raise RuntimeError(f"table {name} was created twice")
    return spark.read.table(name)


def reopen_people_table(spark: SparkSession, location: str, name: str = "people") -> DataFrame:
    """Open the people table by name, registering it from its files if needed."""
    return open_bucketed_table(spark, name, location, PEOPLE_SCHEMA, PEOPLE_BUCKETS, BUCKET_COLUMN)


def bucketed_age_counts(spark: SparkSession, name: str = "people") -> DataFrame:
    """People per age from the bucketed table, read by name."""
    return count_per_bucket_key(spark.read.table(name), BUCKET_COLUMN, "people")


# A quoted field ("...") counts as one field, commas inside it included.
_QUOTED_FIELD = r'"[^"]*"'


def roster_bad_lines(lines: DataFrame) -> DataFrame:
    """Lines of the people CSV that do not hold exactly a name and a plain age.

    The first line (the header) and blank lines are skipped.  Reasons, first
    that applies: ``field_count`` (not two fields, commas inside double
    quotes not splitting), ``empty_name`` (name blank after trimming) and
    ``bad_age`` (age not 1 to 3 ASCII digits, or above 150).  The header's
    position is a scalar subquery, so the check is a single map-side pass.
    """
    first = lines.agg(F.min("line_no")).scalar()
    fields = F.split(F.regexp_replace(F.col("line"), _QUOTED_FIELD, "Q"), ",", -1)
    name = F.regexp_replace(fields[0], r"^\s+|\s+$", "")
    age = fields[1]
    reason = (F.when(F.size(fields) != 2, F.lit("field_count"))
              .when(name == F.lit(""), F.lit("empty_name"))
              .when(~age.rlike(r"^[0-9]{1,3}\z") | (age.try_cast("int") > 150), F.lit("bad_age")))
    body = lines.where((F.col("line_no") != first) & ~F.col("line").rlike(r"^\s*\z"))
    return (body.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("line_no", "line", "reason"))


def run_roster_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return roster_bad_lines(spark.read.parquet(table_path(data_dir, "roster_lines")))


ROSTER_BAD_LINES_SQL = r"""
WITH b AS (
  SELECT line_no, line, string_split(regexp_replace(line, '"[^"]*"', 'Q', 'g'), ',') AS f
  FROM roster_lines
  WHERE line_no <> (SELECT min(line_no) FROM roster_lines) AND NOT regexp_full_match(line, '\s*')
), r AS (
  SELECT line_no, line,
         CASE WHEN len(f) <> 2 THEN 'field_count'
              WHEN regexp_replace(f[1], '^\s+|\s+$', '', 'g') = '' THEN 'empty_name'
              WHEN NOT regexp_full_match(f[2], '[0-9]{1,3}') OR TRY_CAST(f[2] AS INTEGER) > 150 THEN 'bad_age'
         END AS reason
  FROM b)
SELECT * FROM r WHERE reason IS NOT NULL
"""
