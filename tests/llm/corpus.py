"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.session import create_small_dataframe

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "str",
            "lang": "str",
            "source": "str",
            "n_chars": "int64",
        }
    ),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
    "benchmark": pa.schema({"item_id": "int64", "text": "str"}),
    "pages": pa.schema({"page_id": "int64", "url": "str", "html": "str"}),
    "embeddings": pa.schema(
        {"vec_id": "int64", "embedding": pa.list_(pa.float32()), "label": "int32"}
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "Two WORDS",
    "x" * 70_000,
    "nul\x00byte and\x0bvertical\x1ctab",
    "Ärger İstanbul ΟΔΟΣ no break é ́mark 日本語 🎬",
    "it's <|endoftext|> 3.14, isn't it?!",
    "again " * 3_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "text_no",
    "digest_high",
    "label",
    "n",
    "size",
    "count",
    "a.b",
]


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate random words. Sequences from different seeds have no passage in common."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(50_000)}" for _ in range(n_words)]


def mutate_words(words: list[str], fraction: float, seed: int) -> list[str]:
    """Return a copy with a random substitution, deletion or insertion at a fraction of positions."""
    rng, result = random.Random(seed), list(words)
    for pos in sorted(
        rng.sample(range(len(words)), int(fraction * len(words))), reverse=True
    ):
        new_word = f"edit{rng.randrange(10**9)}"
        result[pos : pos + 1] = rng.choice([[new_word], [], [new_word, result[pos]]])
    return result


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text)`` rows; text may be a word list."""
    text_rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    return create_small_dataframe(
        spark, text_rows, "doc_id BIGINT, text STRING"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names conflict with internal ones, each set to the literal ``mine``."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)}
    )


def assert_columns_preserved(rows: list) -> None:
    """Assert that the conflicting columns are unchanged in the collected rows."""
    assert {row[name] for row in rows for name in CONFLICTING_COLUMN_NAMES} == {"mine"}


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)
