"""Content rules: which page views count, their content code and item id.

A page view counts for recommendation when the tracker event is exactly
``page_view``, the visitor key is a signed-in user (``u:``) or a device
(``d:``), the tracker day lies in the requested range and the page matches
one of the content rules below.  Comparisons are byte for byte: a trailing
space, another case or a NULL never matches.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ContentRule:
    """One kind of content page.

    ``item_column`` names the event column holding the item id on that page;
    when ``visibility_column`` is set, the row only counts if that column
    equals ``visibility_value`` exactly.
    """

    page: str
    code: str
    item_column: str
    visibility_column: str | None = None
    visibility_value: str | None = None
    label: str = ""


# The five content rules of the tracker (page name, content code, item column,
# visibility column and required value).  Codes 1-3 are the library pages
# (guideline, book, literature detail); 4 is a public forum post and 5 a
# public group.
CONTENT_RULES: tuple[ContentRule, ...] = (
    ContentRule("指南详情页", "1", "item_nid", None, None, "guideline"),
    ContentRule("图书详情页", "2", "item_nid", None, None, "book"),
    ContentRule("文献详情页", "3", "item_nid", None, None, "literature"),
    ContentRule("discuss_detail", "4", "share_uid", "item_type", "公开讨论帖", "public post"),
    ContentRule("group", "5", "group_uid", "type", "公开的", "public group"),
)

# The event name of a page view and the two visitor-key prefixes that count.
PAGE_VIEW_EVENT = "page_view"
VISITOR_PREFIXES = ("u:", "d:")

LIBRARY_CODES = ("1", "2", "3")
COMMUNITY_CODES = ("4", "5")


def rules_for(codes: Iterable[str], rules: Sequence[ContentRule] = CONTENT_RULES) -> tuple[ContentRule, ...]:
    """The rules whose code is in ``codes``, in rule order."""
    wanted = set(codes)
    return tuple(r for r in rules if r.code in wanted)


def as_date(value) -> Column:
    """A DATE literal from a ``datetime.date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def code_of_page(page: Column | str = "page", rules: Sequence[ContentRule] = CONTENT_RULES) -> Column:
    """Content code of a page name; NULL for any other or NULL page."""
    page = F.col(page) if isinstance(page, str) else page
    expr = None
    for r in rules:
        expr = (F.when(page == F.lit(r.page), F.lit(r.code)) if expr is None
                else expr.when(page == F.lit(r.page), F.lit(r.code)))
    return expr if expr is not None else F.lit(None).cast("string")


def item_of_page(page: Column | str = "page", default: str | None = None,
                 rules: Sequence[ContentRule] = CONTENT_RULES) -> Column:
    """The item id an event shows, taken from the column its page uses.

    Only rules whose item column differs from ``default`` are tested; every
    other page takes ``default`` (NULL when it is None).  There is no
    fallback between columns: a post without ``share_uid`` has a NULL item.
    """
    page = F.col(page) if isinstance(page, str) else page
    expr = None
    for r in rules:
        if default is not None and r.item_column == default:
            continue
        cond = page == F.lit(r.page)
        expr = (F.when(cond, F.col(r.item_column)) if expr is None
                else expr.when(cond, F.col(r.item_column)))
    fallback = F.col(default) if default is not None else F.lit(None).cast("string")
    return fallback if expr is None else expr.otherwise(fallback)


def rule_match(rules: Sequence[ContentRule] = CONTENT_RULES) -> Column:
    """True when the row's page matches a rule and meets its visibility test."""
    plain = [r.page for r in rules if r.visibility_column is None]
    terms = []
    if plain:
        terms.append(F.col("page").isin(plain))
    for r in rules:
        if r.visibility_column is not None:
            terms.append((F.col("page") == F.lit(r.page))
                         & (F.col(r.visibility_column) == F.lit(r.visibility_value)))
    cond = terms[0]
    for t in terms[1:]:
        cond = cond | t
    return cond


def visitor_prefix_ok(col: Column | str = "distinct_id") -> Column:
    """Visitor key starts with ``u:`` or ``d:`` (case-sensitive, untrimmed)."""
    col = F.col(col) if isinstance(col, str) else col
    cond = None
    for p in VISITOR_PREFIXES:
        t = col.startswith(p)
        cond = t if cond is None else cond | t
    return cond


def counted_view_filter(date_from=None, date_to=None, rules: Sequence[ContentRule] = CONTENT_RULES) -> Column:
    """The filter that selects counted page views; a missing bound leaves that side of the dates open.

    Every term is on a stored column, so the whole predicate reaches the
    Parquet scan (``event``, ``page`` and ``date`` as pushed filters, the
    visitor prefix as ``StringStartsWith``) and a date-partitioned log is
    pruned to the days in range.
    """
    counted = (F.col("event") == F.lit(PAGE_VIEW_EVENT)) & visitor_prefix_ok("distinct_id")
    if date_from is not None:
        counted = counted & (F.col("date") >= as_date(date_from))
    if date_to is not None:
        counted = counted & (F.col("date") <= as_date(date_to))
    return counted & rule_match(rules)


def counted_views(events: DataFrame, date_from, date_to,
                  rules: Sequence[ContentRule] = CONTENT_RULES) -> DataFrame:
    """Counted page views with their content ``code`` and resolved ``item``.

    The filter is applied on the stored columns first and the derived
    columns are added after it, so Catalyst prunes and pushes down before
    any expression is evaluated.
    """
    return (events.where(counted_view_filter(date_from, date_to, rules))
            .withColumn("code", code_of_page("page", rules))
            .withColumn("item", item_of_page("page", default=_shared_item_column(rules), rules=rules)))


def _shared_item_column(rules: Sequence[ContentRule]) -> str | None:
    """The item column used by the plain (no visibility test) rules, if any.

    Pages not named by a rule never pass :func:`rule_match`, so resolving
    "other pages" to this column is the same as listing each page.
    """
    cols = {r.item_column for r in rules if r.visibility_column is None}
    return cols.pop() if len(cols) == 1 else None


# The same rules as SQL text, for checking results in other engines: the
# content code and item of a page, and the pages each extract counts.
PAGE_CODE_SQL = ("CASE page WHEN '指南详情页' THEN '1' WHEN '图书详情页' THEN '2' WHEN '文献详情页' THEN '3' "
                 "WHEN 'discuss_detail' THEN '4' WHEN 'group' THEN '5' END")
PAGE_ITEM_SQL = "CASE page WHEN 'discuss_detail' THEN share_uid WHEN 'group' THEN group_uid ELSE item_nid END"
LIBRARY_PAGES_SQL = "page IN ('指南详情页', '图书详情页', '文献详情页')"
COMMUNITY_PAGES_SQL = "(page = 'discuss_detail' AND item_type = '公开讨论帖') OR (page = 'group' AND type = '公开的')"
ALL_PAGES_SQL = f"{LIBRARY_PAGES_SQL} OR {COMMUNITY_PAGES_SQL}"


def counted_views_sql(date_from: str, date_to: str, pages: str = ALL_PAGES_SQL) -> str:
    """A SQL subquery (aliased ``v``) of the counted views over ``page_views``,
    with every log column plus ``code`` and ``item``."""
    return f"""(
SELECT *, {PAGE_CODE_SQL} AS code, {PAGE_ITEM_SQL} AS item
FROM page_views
WHERE event = 'page_view'
  AND (starts_with(distinct_id, 'u:') OR starts_with(distinct_id, 'd:'))
  AND date BETWEEN DATE '{date_from}' AND DATE '{date_to}'
  AND ({pages})
) v"""
