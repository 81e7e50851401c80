"""Exact sets of 64-bit ids as bitmaps, which Spark can union, intersect and count with bitwise ops.

An id's upper bits select a ``word`` and its lowest six select a bit in that word's ``bits``. Only
non-zero words are stored, so consecutive ids need up to 64 times fewer rows than a plain list, and
sparse ids never need more. Spark's built-in bitmap functions use 4 KB for each isolated id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.lookup import Lookup, attach

_WORD_SHIFT = 6


def build_bitmaps(rows: DataFrame, key: str, *group_cols: str | Column) -> DataFrame:
    """Encode each group's non-null values of an integer column as ``(*group_cols, word, bits)``."""
    non_null = rows.filter(F.isnotnull(key))
    return non_null.groupBy(*group_cols, _word(key).alias("word")).agg(
        F.bit_or(_bit_mask(key)).alias("bits")
    )


@dataclass(frozen=True)
class IdSet:
    """A bitmap of the distinct values in a table's ``key`` column."""

    key: str
    words: Lookup

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> IdSet:
        """Build the set of a column's non-null values, aggregating map-side before the shuffle."""
        return cls(key, Lookup.materialize(build_bitmaps(rows, key), "word"))


def with_membership(rows: DataFrame, **id_sets: IdSet) -> DataFrame:
    """Add a boolean column per keyword, true if that set contains the row's id. Null ids yield false."""
    with_words = rows.withColumns(
        {f"_{name}_word": _word(id_set.key) for name, id_set in id_sets.items()}
    )
    lookups, flags = [], []
    for name, id_set in id_sets.items():
        lookups.append(id_set.words.renamed(word=f"_{name}_word", bits=f"_{name}_bits"))
        masked_bit = F.col(f"_{name}_bits").bitwiseAND(_bit_mask(id_set.key))
        flags.append((F.zeroifnull(masked_bit) != 0).alias(name))
    return attach(with_words, *lookups).select(*rows.columns, *flags)


def _word(key: str) -> Column:
    return F.shiftright(F.col(key).cast("bigint"), _WORD_SHIFT)


def _bit_mask(key: str) -> Column:
    return F.expr(f"shiftleft(1L, int({key} & {2**_WORD_SHIFT - 1}))")
