"""Event-level jobs over the tracker log: classification, cleaning and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrec.functions.content import COMMUNITY_CODES, PAGE_CODE_SQL, code_of_page, item_of_page, rules_for
from viewrec.operators.split import hash_fraction
from viewrec.sources.events import PAGE_VIEW_COLUMNS, page_views_table
from viewrec.workspace import new_run_dir

# Well-formed visitor keys: a signed-in user is 'u:' and ASCII digits, a
# device is 'd:' and exactly 16 lower-case hex digits.
USER_KEY_PATTERN = r"^u:[0-9]+\z"
DEVICE_KEY_PATTERN = r"^d:[0-9a-f]{16}\z"


def classify_page(events: DataFrame) -> DataFrame:
    """Every event with the content code of its page (NULL for other pages)."""
    return events.select("event_id", "page", code_of_page("page").alias("code"))


def resolve_item_id(events: DataFrame) -> DataFrame:
    """Every event with the item its page shows.

    ``item`` is the post id on post pages, the group id on group pages and
    NULL elsewhere; ``item_default`` uses ``item_nid`` for every other page.
    """
    return events.select("event_id", "page",
                         item_of_page("page", rules=rules_for(COMMUNITY_CODES)).alias("item"),
                         item_of_page("page", default="item_nid").alias("item_default"))


def dedupe_page_views(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: resent copies of an event are dropped.

    Copies carry the same event id, so deduplication keys on it alone and
    rows with different ids are kept even when otherwise equal.  The copy
    that arrived first is kept (``min_by`` over ``logged_at``).  Few rows are
    copies, so summarising them before the shuffle would only add a sort.
    Rows are shuffled by event id first and sorted once.  An id has few
    copies, so no key is hot.
    """
    rest = [c for c in PAGE_VIEW_COLUMNS if c != "event_id"]
    first_arrival = F.min_by(F.struct(*rest), F.col("logged_at"))
    return (events.repartition("event_id").groupBy("event_id").agg(first_arrival.alias("_row"))
            .select("event_id", *[F.col(f"_row.{c}").alias(c) for c in rest]))


def quarantine_reason(events: DataFrame) -> DataFrame:
    """Each row with ``reason``: the first broken format rule, NULL when valid."""
    vid = F.col("distinct_id")
    well_formed = vid.rlike(USER_KEY_PATTERN) | vid.rlike(DEVICE_KEY_PATTERN)
    reason = (F.when(vid.isNull() | (vid == F.lit("")), F.lit("no_visitor"))
              .when(~well_formed, F.lit("bad_visitor"))
              .when(F.col("page").isNull(), F.lit("no_page"))
              .when(F.col("date").isNull(), F.lit("no_date"))
              .when(F.col("date") != F.to_date(F.col("ts")), F.lit("date_mismatch")))
    return events.withColumn("reason", reason)


def quarantine_bad_events(events: DataFrame, out_dir: str) -> tuple[str, str]:
    """Split the log into a clean table and a quarantine table with reasons.

    ``<out_dir>/outcome=clean`` holds the valid rows and
    ``<out_dir>/outcome=quarantine`` the invalid ones with their reason.  Each
    is written in a pass of its own, because a write partitioned by outcome
    sorts all rows of a task in memory.  Both tables exist afterwards, even
    when no row belongs to them.  Returns the two folder paths.
    """
    checked = quarantine_reason(events)
    clean, bad = f"{out_dir}/outcome=clean", f"{out_dir}/outcome=quarantine"
    checked.where(F.col("reason").isNull()).write.mode("overwrite").parquet(clean)
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(bad)
    return clean, bad


def visitor_sample(events: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """All events of a repeatable sample of visitors.

    A visitor is in the sample when the hash fraction of (seed, key) is
    below ``fraction``: the choice depends only on the key and the seed, so
    a visitor's events are kept or dropped together on any partitioning,
    and the sample is a map-side filter with no shuffle.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return (events.where(F.col("distinct_id").isNotNull()
                         & (hash_fraction("distinct_id", seed) < F.lit(float(fraction))))
            .select(*PAGE_VIEW_COLUMNS))


def hot_visitor_report(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Visitor keys holding at least ``share`` of all events with a visitor.

    The total is a scalar subquery (one number), so no join or single
    partition is needed; per-visitor counts are partially aggregated in each
    map task, which keeps a crawler-sized key from forming one huge group.
    """
    keyed = events.where(F.col("distinct_id").isNotNull())
    total = keyed.agg(F.count(F.lit(1))).scalar()
    per = keyed.groupBy("distinct_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(F.col("event") == F.lit("page_view"), 1).otherwise(0)).cast("bigint").alias("page_views"),
        F.countDistinct("date").alias("days"))
    return (per.where(F.col("events") >= F.lit(share) * total)
            .select("distinct_id", "events", "page_views",
                    (F.col("events") / total).cast("double").alias("share"), "days"))


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Per event day: events and how many arrived more than 1 hour, 1 day or a
    calendar day after they happened, with the largest delay in seconds."""
    delay = F.expr("timestampdiff(MICROSECOND, ts, logged_at)") / F.lit(1e6)
    return (events.withColumn("day", F.to_date("ts")).withColumn("delay", delay)
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(F.col("delay") > 3600, 1)).alias("late_1h"),
                 F.count(F.when(F.col("delay") > 86400, 1)).alias("late_1d"),
                 F.count(F.when(F.to_date("logged_at") > F.col("day"), 1)).alias("after_day"),
                 F.max("delay").cast("double").alias("max_delay")))


# --- jobs over a data folder -------------------------------------------------

def run_classify_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_page(page_views_table(spark, data_dir))


def run_resolve_item_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_item_id(page_views_table(spark, data_dir))


def run_dedupe_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_page_views(page_views_table(spark, data_dir))


def run_quarantine_bad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and quarantine tables, return every row's reason read back."""
    clean, bad = quarantine_bad_events(page_views_table(spark, data_dir), new_run_dir(spark, "quarantine"))
    return (spark.read.parquet(clean).select("event_id", F.lit(None).cast("string").alias("reason"))
            .unionByName(spark.read.parquet(bad).select("event_id", "reason")))


def run_visitor_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor_sample(page_views_table(spark, data_dir))


def run_hot_visitor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_visitor_report(page_views_table(spark, data_dir))


def run_late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrival_report(page_views_table(spark, data_dir))


# --- SQL statements of the same results, for checking in other engines --------

CLASSIFY_PAGE_SQL = f"SELECT event_id, page, {PAGE_CODE_SQL} AS code FROM page_views"
RESOLVE_ITEM_ID_SQL = """
SELECT event_id, page,
       CASE page WHEN 'discuss_detail' THEN share_uid WHEN 'group' THEN group_uid END AS item,
       CASE page WHEN 'discuss_detail' THEN share_uid WHEN 'group' THEN group_uid ELSE item_nid END AS item_default
FROM page_views
"""
DEDUPE_PAGE_VIEWS_SQL = "SELECT DISTINCT * FROM page_views"
QUARANTINE_BAD_EVENTS_SQL = """
SELECT event_id,
       CASE WHEN distinct_id IS NULL OR distinct_id = '' THEN 'no_visitor'
            WHEN NOT (regexp_full_match(distinct_id, 'u:[0-9]+') OR regexp_full_match(distinct_id, 'd:[0-9a-f]{16}'))
                 THEN 'bad_visitor'
            WHEN page IS NULL THEN 'no_page'
            WHEN date IS NULL THEN 'no_date'
            WHEN date <> CAST(ts AS DATE) THEN 'date_mismatch' END AS reason
FROM page_views
"""
HOT_VISITOR_REPORT_SQL = """
WITH k AS (SELECT * FROM page_views WHERE distinct_id IS NOT NULL),
     t AS (SELECT count(*) AS n FROM k)
SELECT distinct_id, count(*) AS events,
       CAST(sum(CASE WHEN event = 'page_view' THEN 1 ELSE 0 END) AS BIGINT) AS page_views,
       count(*) / max(t.n) AS share, count(DISTINCT date) AS days
FROM k, t GROUP BY distinct_id HAVING count(*) >= 0.01 * max(t.n)
"""
LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (SELECT CAST(ts AS DATE) AS day, logged_at,
                  date_diff('microsecond', ts, logged_at) / 1e6 AS delay FROM page_views)
SELECT day, count(*) AS events,
       count(*) FILTER (WHERE delay > 3600) AS late_1h,
       count(*) FILTER (WHERE delay > 86400) AS late_1d,
       count(*) FILTER (WHERE CAST(logged_at AS DATE) > day) AS after_day,
       max(delay) AS max_delay
FROM d GROUP BY day
"""
