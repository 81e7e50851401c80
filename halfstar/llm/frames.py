"""DataFrame helpers for passing input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Two 64-bit hashes, which together identify a text.
DIGEST_COLUMNS = ("digest_high", "digest_low")


def wrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add the given columns alongside it."""
    return rows.select(F.struct("*").alias("row"), *alias_columns(**columns))


def unwrap_rows(wrapped: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append the given columns, replacing any with the same name."""
    passthrough_columns = [
        name
        for name in wrapped.schema["row"].dataType.names
        if name.lower() not in columns
    ]
    return wrapped.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        *alias_columns(**columns)
    )


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def text_digest() -> dict[str, Column]:
    """Return the :data:`DIGEST_COLUMNS` expressions for ``text``, hashing null as an empty string."""
    text = F.coalesce("text", F.lit(""))
    return {name: F.xxhash64(F.lit(name), text) for name in DIGEST_COLUMNS}


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
