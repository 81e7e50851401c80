"""Sample tables for tests. All IDs, titles and malformed lines are synthetic."""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.times import (
    SECONDS_PER_DAY,
    MIN_EPOCH_SECONDS,
    MAX_EPOCH_SECONDS,
)
from halfstar.session import create_small_dataframe
from halfstar.sources.tables import SCHEMAS

LOWEST, HIGHEST = -(2**63), 2**63 - 1
NEW_YEAR_TS = 1_704_067_200

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_LTZ": pa.timestamp("us", "UTC"),
}
_EDGE_CASE_RATINGS = [None, math.nan, math.inf, -math.inf, 0.0, -1.5, 3.25, 6.0]
_EDGE_CASE_TIMESTAMPS = [None, 0, -1, -3601, NEW_YEAR_TS * 1000, LOWEST, HIGHEST]
_EDGE_CASE_TIMESTAMPS += [
    MIN_EPOCH_SECONDS,
    MIN_EPOCH_SECONDS - 1,
    MAX_EPOCH_SECONDS,
    MAX_EPOCH_SECONDS + 1,
]

_MOVIES = [
    (1, "Hit (1999)", "Comedy|Drama"),
    (2, "Twin (2001)", "Drama|Comedy"),
    (3, "Twin (2001)", " drama |DRAMA|Noir|"),
    (4, "twin (2001) ", ""),
    (5, "", None),
    (6, None, "Noir"),
    (7, "Café", "|"),
    (8, "Café", "Épic|Noir"),
    (-9, '"Quoted" \\ \U0001f3ac', "Comedy|Drama"),
    (HIGHEST, "Long " * 500, "Comedy"),
    (77, "Never rated", "Western"),
]
_MALFORMED_RATING_LINES = [
    None,
    "",
    "   ",
    "user::item::rating::ts",
    "1::2::3",
    "1::2::3::4::5",
    "1::2::3::4::",
    "1:::2::3::4",
    "1,2,3,4",
    " 007 :: -9 :: 03.50 :: -1 ",
    "1::2::3.::4",
    "1::2::.5::4",
    "1::2::1e1::4",
    "1::2::NaN::4",
    '1::2::"4"::4',
    "1::2::3,5::4",
    "1::2::::4",
    "+1::2::3::4",
    "1\t::2::3::4",
    "1::2::3::4\r",
    "١::2::3::4",
    "1::2::3::4.0",
    f"{HIGHEST}::{LOWEST}::-0.5::0",
    f"{HIGHEST + 1}::2::3::4",
    f"1::2::{'9' * 400}::4",
    f"{'0' * 30}1::2::3::4",
]
_MOVIE_LINES = [
    None,
    "",
    "1::Hit (1999)::Comedy|Drama",
    "2::First::Drama",
    " 2 ::Second::Drama ",
    "3::a::b::c",
    "4::short",
    "5",
    "x::t::g",
    "::t::g",
    "6::Colon:::Noir",
    '100::"New" \\ \U0001f3ac::',
    f"{HIGHEST + 1}::Too large::Noir",
]


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema for ``table_name``."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write each standard table as a directory of three part files. Omitted tables are empty."""
    for name in SCHEMAS:
        for part in range(3):
            path = output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            write_rows(path, name, tables.get(name, [])[part::3])
    return str(output_dir)


def make_ratings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a ratings DataFrame from ``(user_id, item_id, rating[, ts])`` rows."""
    rows_with_ids = [(row_id, *row, 0)[:5] for row_id, row in enumerate(rows)]
    return create_small_dataframe(spark, rows_with_ids, SCHEMAS["ratings"])


def make_movies_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a movies DataFrame from ``(item_id, title, genres)`` rows."""
    return create_small_dataframe(spark, rows, SCHEMAS["movies"])


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate small tables with hot keys, duplicates, nulls, extreme values and malformed text."""
    rng = random.Random(7)
    users = [*range(1, 40), -5, LOWEST, HIGHEST, None]
    items = [*range(1, 25), -9, HIGHEST, None]

    def make_rating(start_ts: int, span_seconds: int, extra_ids: tuple = ()) -> tuple:
        user = 1 if rng.random() < 0.3 else rng.choice([*users, *extra_ids])
        item = rng.choice([1, 1, 2, 3] if rng.random() < 0.6 else [*items, *extra_ids])
        rating = (
            rng.choice(_EDGE_CASE_RATINGS)
            if rng.random() < 0.1
            else rng.randint(1, 10) / 2
        )
        valid_ts = start_ts + rng.randrange(span_seconds)
        return (
            user,
            item,
            rating,
            rng.choice(_EDGE_CASE_TIMESTAMPS) if rng.random() < 0.1 else valid_ts,
        )

    ratings = [make_rating(1_300_000_000, 400_000_000) for _ in range(900)]
    ratings += (
        [(2, 4, 4.0, 1_500_000_000)] * 101 + [(3, 5, 2.0, 86_400)] * 120 + ratings[:20]
    )
    ratings += [
        (user, item, 1.0 + user % (2 + item), 9)
        for user in range(200, 320)
        for item in (1, 2)
    ]
    probe_ratings = [
        make_rating(1_300_000_000, 400_000_000, (500, 501)) for _ in range(300)
    ]

    events = [
        make_rating(NEW_YEAR_TS, 4 * SECONDS_PER_DAY, (500, 501, 77))
        for _ in range(250)
    ] + ratings[:30]
    events += [
        (9, 9, 3.0, NEW_YEAR_TS + offset)
        for offset in (-1, 0, SECONDS_PER_DAY, SECONDS_PER_DAY + 1)
    ]
    feed = []
    for event_id, event in enumerate(events, start=-3):
        event_ts = (
            event[3]
            if NEW_YEAR_TS <= (event[3] or 0) < 2 * NEW_YEAR_TS
            else NEW_YEAR_TS
        )
        delay = timedelta(
            seconds=rng.choice([-5, 10, 3600, 3600.000001, 9 * SECONDS_PER_DAY])
        )
        feed.append(
            (event_id, *event, datetime.fromtimestamp(event_ts, timezone.utc) + delay)
        )
    to_score = [
        make_rating(NEW_YEAR_TS, 4 * SECONDS_PER_DAY, (500,)) for _ in range(120)
    ] + [(9, 9, None, NEW_YEAR_TS)]
    requests = [
        (request_id, user, item, ts)
        for request_id, (user, item, _, ts) in enumerate(to_score)
    ]

    lines = [
        "::".join("" if value is None else str(value) for value in row)
        for row in ratings
    ]
    return {
        "ratings": [(row_id, *row) for row_id, row in enumerate(ratings, start=-50)],
        "probe_ratings": [(row_id, *row) for row_id, row in enumerate(probe_ratings)],
        "later_ratings": [
            (row_id, *row) for row_id, row in enumerate(probe_ratings[::-2])
        ],
        "movies": _MOVIES,
        "rating_lines": list(enumerate(lines + _MALFORMED_RATING_LINES)),
        "movie_lines": list(enumerate(_MOVIE_LINES)),
        "rating_feed": feed + feed[::7],
        "score_requests": requests + requests[::5],
    }
