"""Name and label expressions. Text is used exactly as stored: no trimming or case change."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffbook.functions.money import col_

# Labels: the manager shown for people without one, and the two employee statuses.
TOP_MANAGEMENT = "Top management"
ACTIVE = "Active"
DISMISSED = "Dismissed"


def full_name(last: Column | str, first: Column | str, middle: Column | str) -> Column:
    """``last + ' ' + first + ' ' + middle``; a missing middle name leaves a trailing space.

    NULL when the first or the last name is NULL (``concat`` propagates NULL).
    """
    return F.concat(col_(last), F.lit(" "), col_(first), F.lit(" "), F.coalesce(col_(middle), F.lit("")))


def short_name(last: Column | str, first: Column | str) -> Column:
    """``Last F.``: last name, the first code point of the first name and a dot."""
    return F.concat(col_(last), F.lit(" "), F.substring(col_(first), 1, 1), F.lit("."))


def status(dismiss_date: Column | str) -> Column:
    """``Active`` without a dismissal date, else ``Dismissed`` (future dates too)."""
    return F.when(col_(dismiss_date).isNull(), F.lit(ACTIVE)).otherwise(F.lit(DISMISSED))


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space (tabs and line breaks too, not only blanks)."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def payment_kind(type_col: Column | str = "type") -> Column:
    """Payment type trimmed of surrounding white space and lower-cased."""
    return F.lower(strip_space(type_col))


def normalised_type(type_col: Column | str = "type") -> Column:
    """``Salary`` or ``Bonus`` for any case and padding variant; NULL for anything else."""
    kind = payment_kind(type_col)
    return F.when(kind == "salary", F.lit("Salary")).when(kind == "bonus", F.lit("Bonus"))


def code_points(c: Column | str) -> Column:
    """Length in Unicode code points (Spark's ``char_length``)."""
    return F.char_length(col_(c))
