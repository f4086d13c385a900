"""Positions of pattern matches in text, as Spark expressions whose time grows in proportion to the text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from dagledger.functions.binding import bound

#: Matches whose places are added up at once. An array grows by being copied, so one long array would take quadratic time.
_BLOCK = 256
_SPAN = "struct<start: int, end: int, match: string, gap: string>"


def _pairs(text: Column, pattern: str) -> Column:
    """Every match with the text (``gap``) between it and the one before; what follows the last one has no match."""
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))


def pattern_spans(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches: an array of ``start``, ``end`` (exclusive, in code points), ``match`` and ``gap``, the text before it.

    Splitting at the pattern yields the texts between the matches; their lengths
    and those of the matches add up to the positions.
    """
    none = F.array().cast(f"array<{_SPAN}>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"), pair["gap"].alias("gap"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def add_block(pairs: Column) -> Callable:
        def run(state: Column, first: Column) -> Column:
            block = F.aggregate(F.slice(pairs, first, _BLOCK), F.struct(state["at"].alias("at"), none.alias("spans")), add)
            return bound(block, lambda b: F.struct(b["at"].alias("at"), F.concat(state["blocks"], F.array(b["spans"])).alias("blocks")))

        return run

    def placed(pairs: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{_SPAN}>>").alias("blocks"))
        firsts = F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(_BLOCK))
        return F.flatten(F.aggregate(firsts, start, add_block(pairs), lambda state: state["blocks"]))

    def found(text: Column) -> Column:
        matches = F.filter(_pairs(text, pattern), lambda pair: pair["match"].isNotNull())
        return F.when(text.rlike(pattern), bound(matches, placed)).otherwise(none)

    return bound(text, found)


def blanked(text: Column, pattern: str, mark: str, where: Callable[[Column], Column] = lambda match: F.lit(True)) -> Column:
    """The text with every character of a match (for which ``where`` holds) replaced by ``mark``."""

    def piece(pair: Column) -> Column:
        match = F.coalesce(pair["match"], F.lit(""))
        return F.concat(pair["gap"], F.when(where(match), F.repeat(F.lit(mark), F.char_length(match))).otherwise(match))

    return bound(text, lambda t: F.when(t.rlike(pattern), F.array_join(F.transform(_pairs(t, pattern), piece), "")).otherwise(t))
