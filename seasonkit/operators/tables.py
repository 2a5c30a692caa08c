"""Turn parsed HTML tables (``doc.tables``) into rows and columns.

All of this is Spark expressions over the arrays produced by
``seasonkit.operators.html.parse_pages``: no Python runs here.

Naming modes for header cells:

* ``data-stat``: the cell's ``data-stat`` attribute;
* ``aria-label``: the ``aria-label`` attribute, ``/`` to ``_per_``, spaces to
  ``_``, lower case, ``_`` before a leading digit;
* ``text``: the stripped text, lower case, a repeated name gaining ``_2``,
  ``_3`` in order.

Row modes: ``has_td`` (at least one ``td``), ``full_table`` (class
``full_table``) and ``no_class`` (no class attribute, and a ``td``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonkit.functions.columns import normalize_label

NAMINGS = ("data-stat", "aria-label", "text")
ROW_MODES = ("has_td", "full_table", "no_class")


def dedupe_names(names: Column) -> Column:
    """A name seen earlier in the array gains ``_2``, ``_3``, ... in order."""
    return F.transform(
        names,
        lambda x, i: F.when(
            F.size(F.filter(F.slice(names, 1, i), lambda y: y == x)) > 0,
            F.concat(x, F.lit("_"), (F.size(F.filter(F.slice(names, 1, i), lambda y: y == x)) + 1).cast("string")),
        ).otherwise(x),
    )


def header_names(header: Column, naming: str) -> Column:
    """Column names of a parsed header under one naming mode."""
    if naming == "data-stat":
        return F.transform(header, lambda h: h["stat"])
    if naming == "aria-label":
        return F.transform(header, lambda h: normalize_label(h["aria"]))
    if naming == "text":
        return dedupe_names(F.transform(header, lambda h: F.lower(h["text"])))
    raise ValueError(f"naming must be one of {NAMINGS}, not {naming!r}")


def first_table(docs: DataFrame, table_id: str) -> Column:
    """The parsed table with ``table_id`` (NULL when the page lacks it)."""
    return F.get(F.filter("doc.tables", lambda t: t["table_id"] == F.lit(table_id)), 0)


def row_filter(mode: str) -> Column:
    """Body rows kept by a row mode."""
    has_td = F.size("tds") > 0
    if mode == "has_td":
        return has_td
    if mode == "full_table":
        return F.array_contains("classes", "full_table")
    if mode == "no_class":
        return ~F.col("has_class") & has_td
    raise ValueError(f"mode must be one of {ROW_MODES}, not {mode!r}")
