"""Column expressions shared by the extraction and feature jobs.

Every function returns a ``Column`` built from built-in Spark functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end of a text: Unicode white space (tabs, new lines,
# no-break spaces) plus the four separator controls Python's str.strip removes.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Remove leading and trailing Unicode white space, keep inner spacing."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def strip_marker(c, marker: str = "*") -> Column:
    """Drop every occurrence of ``marker`` (row headers lose their ``*``)."""
    return F.translate(_col(c), marker, "")


def digits_only(c) -> Column:
    """Keep digits only: ``2019*+`` gives ``2019``, ``16th`` gives ``16``."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def decimal_only(c) -> Column:
    """Keep digits and dots: ``(22.6/g)`` gives ``22.6``."""
    return F.regexp_replace(_col(c), "[^0-9.]", "")


def blank_to_null(c) -> Column:
    """An empty (or all-space) text becomes NULL."""
    c = _col(c)
    return F.when(strip_text(c) == "", F.lit(None).cast("string")).otherwise(c)


def typed(c, data_type: str) -> Column:
    """Type an extracted text: blanks and unparsable values become NULL.

    Thousands separators and a trailing percent sign are removed before the
    cast so that ``1,234`` and ``66.7%`` survive as numbers.
    """
    c = _col(c)
    if data_type == "string":
        return blank_to_null(c)
    cleaned = F.regexp_replace(c, _EDGE_SPACE + "|[,%]", "")
    return F.nullif(cleaned, F.lit("")).try_cast(data_type)


def normalize_label(c) -> Column:
    """Column name from an ``aria-label``: ``/`` to ``_per_``, space to ``_``,
    lower case, and ``_`` before a leading digit (``1st Downs`` to ``_1st_downs``)."""
    s = F.lower(F.replace(F.replace(strip_text(c), F.lit("/"), F.lit("_per_")), F.lit(" "), F.lit("_")))
    return F.when(s.rlike("^[0-9]"), F.concat(F.lit("_"), s)).otherwise(s)


def safe_name(c) -> Column:
    """Make a header text a column name: ``%`` to ``_pct``, ``/`` to ``_per_``,
    other runs outside letters, digits and ``_`` to ``_``, no trailing ``_``,
    and ``_`` before a leading digit (``No.`` to ``no``, ``2PM`` to ``_2pm``)."""
    s = F.replace(F.replace(_col(c), F.lit("%"), F.lit("_pct")), F.lit("/"), F.lit("_per_"))
    s = F.regexp_replace(s, "[^A-Za-z0-9_]+", "_")
    s = F.regexp_replace(s, "_+$", "")
    return F.when(s.rlike("^[0-9]"), F.concat(F.lit("_"), s)).otherwise(s)


def link_part(c, i: int) -> Column:
    """Piece ``i`` (from 0) of a ``/``-separated link, NULL when it is absent."""
    return F.get(F.split(_col(c), "/"), i)


def zero_if_null(c) -> Column:
    return F.coalesce(_col(c), F.lit(0))


def share_pct(part, whole) -> Column:
    """``part / whole * 100``; NULL when either side is NULL or ``whole`` is 0."""
    return F.try_divide(_col(part), _col(whole)) * F.lit(100)


def same_flag(a, b) -> Column:
    """1 when both are non-NULL and equal, else 0 (two NULLs are not the same)."""
    return F.when(_col(a) == _col(b), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def change_or_zero(current, previous) -> Column:
    return F.coalesce(_col(current) - _col(previous), F.lit(0)).cast("bigint")
