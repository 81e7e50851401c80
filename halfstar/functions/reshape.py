"""Unpivot the columns of a wide row into multiple labelled rows."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Generate one output row per mapping of column names to expressions or literals.

    This allows several metrics to be computed in a single aggregation and reported one per row.
    """
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return F.inline(F.array(*structs))
