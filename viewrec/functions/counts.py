"""Column expressions for the interaction extracts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A view count as exported: optional sign, ASCII digits and an optional
# fractional part, with surrounding white space.  Group 1 is the whole part.
VIEW_COUNT_PATTERN = r"^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$"


def parse_view_count(col: Column | str = "_views") -> Column:
    """Whole view count from its exported text, NULL for junk.

    ``'3.7'`` gives 3 and ``'-2.9'`` gives -2 (truncation toward zero, since
    only the whole part is kept); exponents, letters, empty text, a bare
    fraction such as ``'.5'``, full-width digits and values outside the
    BIGINT range give NULL.  The expression stays inside whole-stage codegen
    (no Python), and ``try_cast`` keeps ANSI mode from failing the job on a
    bad value.
    """
    col = F.col(col) if isinstance(col, str) else col
    whole = F.regexp_extract(col, VIEW_COUNT_PATTERN, 1)
    return F.when(whole != F.lit(""), whole.try_cast("bigint"))


def starts_with_flag(col: Column | str, prefix: str) -> Column:
    """True when the value starts with ``prefix`` (case-sensitive); NULL stays NULL."""
    col = F.col(col) if isinstance(col, str) else col
    return col.startswith(prefix)
