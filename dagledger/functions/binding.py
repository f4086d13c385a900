"""Values that a Spark expression computes once and uses many times."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row.

    Spark computes an expression inside a lambda function again for every element. As
    the parameter of an outer lambda it is a plain value there.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
