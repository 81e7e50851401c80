"""Queries that profile ratings: size, missing values, data quality and activity distribution."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import profile, sketches
from halfstar.operators.audit import find_violations, summarize_violations
from halfstar.operators.tallies import item_tallies, roll_up, tally
from halfstar.plans.review import review_ratings
from halfstar.queries.shared_sql import ENRICHED, HOUR, VALID_TIME, WEEKDAY, YEAR
from halfstar.sources.storage import job_folder, materialize, write_table
from halfstar.sources.tables import Tables

_ACTIVITY = """
activity AS (
    SELECT 'Movies' AS variable, count(*) AS n FROM enriched GROUP BY item_id
    UNION ALL SELECT 'Users', count(*) FROM enriched GROUP BY user_id
    UNION ALL SELECT 'Genres', count(*) FROM enriched GROUP BY genres),
key_counts AS (
    SELECT variable, count(n) AS n
    FROM (SELECT unnest(['Movies', 'Users', 'Genres']) AS variable)
    LEFT JOIN activity USING (variable) GROUP BY ALL)"""

_MISSING = """
missing AS (
    SELECT unnest(['user_id', 'item_id', 'rating', 'ts', 'title', 'genres']) AS column_name,
        n_cells, n_cells - unnest(present) AS n_missing
    FROM (
        SELECT count(*) AS n_cells, [count(user_id), count(item_id),
            count(*) FILTER (NOT isnan(rating)), count(ts), count(title), count(genres)] AS present
        FROM enriched))"""


def _activity(tables: Tables) -> dict[str, DataFrame]:
    item_stats = materialize(item_tallies(tables.ratings, tables.movies))
    return profile.activity(item_stats, tally(tables.ratings, "user_id"))


def exploration_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report row count, missing values, cardinalities, time patterns and top and bottom titles."""
    tables = Tables(spark, sf_dir)
    return review_ratings(tables.ratings, tables.movies, job_folder(spark, "review"))


EXPLORATION_REPORT_SQL = f"""
WITH {ENRICHED}, {_ACTIVITY}, {_MISSING},
rated AS (SELECT * FROM enriched WHERE isfinite(rating)),
titles AS (
    SELECT title, count(*) AS n, avg(rating) AS mean FROM rated WHERE title IS NOT NULL
    GROUP BY title HAVING count(*) > 100)
SELECT section, CAST(slot AS VARCHAR) AS label, count(*) AS n, avg(rating) AS avg_rating
FROM (
    SELECT unnest(['year', 'hour', 'weekday']) AS section,
        unnest([{YEAR}, {HOUR}, {WEEKDAY}]) AS slot, rating
    FROM rated WHERE {VALID_TIME})
GROUP BY ALL
UNION ALL SELECT 'total', 'rows', count(*), NULL FROM enriched
UNION ALL SELECT 'total', 'missing', CAST(sum(n_missing) AS BIGINT), NULL FROM missing
UNION ALL SELECT 'distinct', variable, n, NULL FROM key_counts
UNION ALL (SELECT 'top', * FROM titles ORDER BY mean DESC, title LIMIT 5)
UNION ALL (SELECT 'bottom', * FROM titles ORDER BY mean, title DESC LIMIT 5)"""


def schema_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the columns, types, row count and sample values of the enriched ratings."""
    tables = Tables(spark, sf_dir)
    item_stats = materialize(item_tallies(tables.ratings, tables.movies))
    return profile.describe_columns(tables.ratings, item_stats)


def missing_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count null and NaN values in the enriched ratings, per column and in total."""
    tables = Tables(spark, sf_dir)
    return profile.missing_cells(tables.ratings, tables.movies)


MISSING_CELLS_SQL = f"""
WITH {ENRICHED}, {_MISSING}
SELECT * FROM missing
UNION ALL SELECT 'all', CAST(sum(n_cells) AS BIGINT), CAST(sum(n_missing) AS BIGINT) FROM missing"""


def distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact distinct counts of movies, users and genre strings; null counts as one value."""
    return profile.distinct_counts(_activity(Tables(spark, sf_dir)))


DISTINCT_COUNTS_SQL = f"WITH {ENRICHED}, {_ACTIVITY} SELECT * FROM key_counts"


def count_by_item(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count ratings per movie."""
    return tally(Tables(spark, sf_dir).ratings, "item_id").select("item_id", "n")


COUNT_BY_ITEM_SQL = "SELECT item_id, count(*) AS n FROM ratings GROUP BY ALL"


def count_by_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count ratings per user."""
    return tally(Tables(spark, sf_dir).ratings, "user_id").select("user_id", "n")


COUNT_BY_USER_SQL = "SELECT user_id, count(*) AS n FROM ratings GROUP BY ALL"


def count_by_genres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count ratings per genre combination."""
    tables = Tables(spark, sf_dir)
    return roll_up(item_tallies(tables.ratings, tables.movies), "genres").select(
        "genres", "n"
    )


COUNT_BY_GENRES_SQL = (
    f"WITH {ENRICHED} SELECT genres, count(*) AS n FROM enriched GROUP BY ALL"
)


def activity_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin movies, users and genre strings by rating count on a log scale."""
    return profile.activity_histogram(_activity(Tables(spark, sf_dir)))


ACTIVITY_HISTOGRAM_SQL = f"""
WITH {ENRICHED}, {_ACTIVITY},
placed AS (
    SELECT variable, log10(n) AS x, (max(log10(n)) OVER v - min(log10(n)) OVER v) / 29 AS w
    FROM activity WINDOW v AS (PARTITION BY variable)),
binned AS (SELECT *, CAST(if(w > 0, ceil(x / w - 0.5 - 1e-9), 0) AS BIGINT) AS bin FROM placed)
SELECT variable, bin, if(w > 0, bin * w, x) AS center, count(*) AS n_keys
FROM binned GROUP BY ALL"""


def rating_quality_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows that violate each data quality rule and save them for inspection."""
    tables = Tables(spark, sf_dir)
    violations = find_violations(tables.ratings, tables.movies)
    return summarize_violations(
        write_table(violations, job_folder(spark, "audit"), "offenders")
    )


RATING_QUALITY_AUDIT_SQL = f"""
WITH offences AS (
    SELECT 'missing_id' AS rule, row_id FROM ratings WHERE user_id IS NULL OR item_id IS NULL
    UNION ALL SELECT 'missing_rating', row_id FROM ratings WHERE rating IS NULL OR isnan(rating)
    UNION ALL SELECT 'off_scale', row_id FROM ratings
        WHERE NOT isnan(rating) AND rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
    UNION ALL SELECT 'bad_time', row_id FROM ratings WHERE ({VALID_TIME}) IS NOT TRUE
    UNION ALL SELECT 'unlisted_item', row_id FROM ratings ANTI JOIN movies USING (item_id)
        WHERE item_id IS NOT NULL
    UNION ALL SELECT 'repeated_row', row_id FROM ratings
        QUALIFY row_id > min(row_id) OVER (PARTITION BY user_id, item_id, rating, ts)
    UNION ALL SELECT 'repeated_pair', row_id FROM ratings
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL
        QUALIFY row_id > min(row_id) OVER (PARTITION BY user_id, item_id))
SELECT rule, count(row_id) AS n_rows, min(row_id) AS first_row_id
FROM (
    SELECT unnest(['missing_id', 'missing_rating', 'off_scale', 'bad_time', 'unlisted_item',
        'repeated_row', 'repeated_pair']) AS rule)
LEFT JOIN offences USING (rule) GROUP BY ALL"""


def approx_distinct_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct user, movie and pair counts per year and overall in a single scan."""
    return sketches.distinct_by_year(Tables(spark, sf_dir).ratings)


def approx_activity_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of the number of ratings per movie, user and genre string."""
    return sketches.activity_quantiles(_activity(Tables(spark, sf_dir)))


def approx_heavy_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy-hitter movies (at least 0.1% of all ratings) with their estimated counts."""
    return sketches.find_heavy_hitters(Tables(spark, sf_dir).ratings)
