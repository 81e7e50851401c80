"""Fingerprints of data and settings, used to match saved results to their inputs."""

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.session import run_in_parallel
from halfstar.sources.storage import table_file_sizes


def digest(*values: object) -> str:
    """Return a short hash of simple values, such as numbers, strings and dataclasses of them."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:24]


def fingerprint(*tables: DataFrame) -> str:
    """Return a content hash of the tables, scanning each once.

    The hash ignores row order and file layout, but covers every value, including duplicate rows.
    """
    return digest(
        *run_in_parallel(
            tables[0].sparkSession,
            *(partial(_count_and_checksum, table) for table in tables)
        )
    )


def seal(spark: SparkSession, folder: str) -> str:
    """Hash the file names and sizes of a folder's tables without reading any rows.

    Every write generates new file names, so the hash changes when a table is replaced or a file is
    added, removed or truncated, but not when the folder is copied elsewhere.
    """
    return digest(sorted(table_file_sizes(spark, folder).items()))


def _count_and_checksum(table: DataFrame) -> tuple[int, int]:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*table.columns, *map(F.isnull, table.columns))
    n_rows, checksum = table.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))
    ).first()
    return n_rows, int(checksum or 0)
