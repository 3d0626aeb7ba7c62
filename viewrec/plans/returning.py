"""Who will come back next week: a chance for every reader, learned from earlier weeks.

The log is reduced to one row per visitor and week.  Visitors who look alike
in a few small whole numbers are then counted together, so the model is fitted
on a table whose size is bounded by those numbers and not by the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewrec.functions.content import counted_views
from viewrec.sources.events import page_views_table
from viewrec.workspace import materialize

WEEK = "2018-09-17"
#: Each at most 16 values, together at most 7 * 7 * 16 * 8 * 8 * 2 combinations.
HABITS = ("days", "silence", "views", "days_before", "days_earlier", "signed_in")


def visitor_weeks(events: DataFrame, first_day: dt.date) -> DataFrame:
    """One row per visitor and week with a counted view: their habits up to its end, and if they ``returned``.

    ``week`` 0 starts on ``first_day``; the last week read is the one after it.
    ``days`` are the days with views, ``silence`` the days without one at the
    week's end, ``views`` the power of two below their number; ``days_before``
    and ``days_earlier`` are the days with views one and two weeks before.
    """
    day = F.datediff("date", F.lit(first_day))
    weeks = (counted_views(events, None, first_day + dt.timedelta(days=13))
             .select("distinct_id", F.floor(day / 7).cast("int").alias("week"), F.pmod(day, F.lit(7)).alias("day"))
             .groupBy("distinct_id", "week")
             .agg(F.count("*").alias("n"), F.max("day").alias("last"), F.bit_or(F.expr("shiftleft(1, day)")).alias("seen"))
             .withColumn("days", F.bit_count("seen")))

    def days_in(offset: int):
        other = Window.partitionBy("distinct_id").orderBy("week").rangeBetween(offset, offset)
        return F.coalesce(F.max("days").over(other), F.lit(0))

    return weeks.select(
        "distinct_id", "week", "days", (6 - F.col("last")).alias("silence"),
        F.least(F.floor(F.log2("n")), F.lit(15)).cast("int").alias("views"),
        days_in(-1).alias("days_before"), days_in(-2).alias("days_earlier"),
        F.col("distinct_id").startswith("u:").cast("int").alias("signed_in"), (days_in(1) > 0).alias("returned"))


def predict_returning_visitors(events: DataFrame, week: str | dt.date = WEEK) -> DataFrame:
    """For each reader of the seven days from ``week`` on, the chance of a counted view in the seven days after.

    The model learns from all earlier weeks, whose outcome is known by the end
    of this one; a week counts half as much as the one after it.  Without an
    earlier view the probability is NULL.  ``returned`` tells what happened.
    """
    first_day = dt.date.fromisoformat(week) if isinstance(week, str) else week
    weeks = materialize(visitor_weeks(events, first_day), "visitor-weeks")
    readers = weeks.where("week = 0")
    # powers of two add up exactly in any order, so a rerun learns from the same numbers
    weight = F.pow(F.lit(0.5), F.least(-1 - F.col("week"), F.lit(20)))
    alike = weeks.where("week < 0").groupBy(*HABITS).agg(
        F.sum(F.when(F.col("returned"), weight).otherwise(0.0)).alias("came"),
        F.sum(F.when(F.col("returned"), 0.0).otherwise(weight)).alias("left"))
    # a sliver of either outcome everywhere keeps every chance between 0 and 1
    examples = alike.select(*HABITS, F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), (F.col("came") + 1 / 64).alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("left") + 1 / 64).alias("weight")))).alias("example"))
    examples = materialize(examples.select(*HABITS, "example.*"), "return-examples")
    if examples.isEmpty():
        return readers.select("distinct_id", F.lit(None).cast("double").alias("probability"), "returned")
    habits = VectorAssembler(inputCols=list(HABITS), outputCol="habits")
    # the table is small by its bound, and one sorted partition adds up in the same order each time
    ordered = habits.transform(examples).repartition(1).sortWithinPartitions(*HABITS, "label")
    model = LogisticRegression(featuresCol="habits", weightCol="weight", regParam=1e-4).fit(ordered)
    return model.transform(habits.transform(readers)).select(
        "distinct_id", vector_to_array("probability")[1].alias("probability"), "returned")


def run_predict_returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_returning_visitors(page_views_table(spark, data_dir))
