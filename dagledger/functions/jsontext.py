"""Telling a complete JSON text from one with something after it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_END = "end-of-document"


def with_end_mark(text: Column) -> Column:
    """The text parsed as the first item of an array that a mark ends; NULL when that is no JSON.

    Spark's JSON reader stops after the first complete value, so ``{} {}`` alone
    would pass. As an array item it must be followed by the mark.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))).try_cast("array<variant>")


def only_value(items: Column) -> Column:
    """The one value of a text read by :func:`with_end_mark`; NULL when there is none or more than one."""
    ended = (F.size(items) == 2) & (F.try_variant_get(F.get(items, F.lit(1)), "$", "string") == _END)
    return F.when(ended, F.get(items, F.lit(0)))
