"""Joins of whole texts with smaller tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 << 20


def beside_texts(table: DataFrame) -> DataFrame:
    """Send a stored table to every executor if it is small, so that the texts it is joined with stay in place.

    ``table`` must come from ``staged``, whose size in bytes is known. Above
    ``BROADCAST_BYTES`` Spark shuffles both sides by key, as for any large join.
    """
    size = int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def with_values(joined: DataFrame, docs: DataFrame, values: dict[str, Column]) -> DataFrame:
    """The columns of ``docs`` from a join, with ``values`` in place of those of the same name and after the others."""
    kept = [values.get(c, docs[c]).alias(c) for c in docs.columns]
    return joined.select(*kept, *(v.alias(c) for c, v in values.items() if c not in docs.columns))
