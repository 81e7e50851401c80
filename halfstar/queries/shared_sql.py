"""DuckDB fragments shared by the queries' SQL equivalents."""

VALID_RATING = "user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)"
VALID_TIME = "ts BETWEEN -62135596800 AND 253402300799"
RATED_AT = f"make_timestamp(CASE WHEN {VALID_TIME} THEN ts END * 1000000)"
YEAR = f"CAST(year({RATED_AT}) AS INT)"
HOUR = f"CAST(hour({RATED_AT}) AS INT)"
WEEKDAY = f"CAST(dayofweek({RATED_AT}) + 1 AS INT)"

TALLY = """count(*) AS n, count(*) FILTER (isfinite(rating)) AS n_rated,
    avg(rating) FILTER (isfinite(rating)) AS avg_rating"""

ENRICHED = "enriched AS (SELECT * FROM ratings LEFT JOIN movies USING (item_id))"

EVENTS = "events AS (SELECT DISTINCT * FROM rating_feed)"

SINGLE_GENRES = """
single_genres AS (
    SELECT DISTINCT item_id, lower(trim(name, ' ')) AS genre
    FROM (SELECT item_id, unnest(string_split(genres, '|')) AS name FROM movies)
    WHERE trim(name, ' ') <> '')"""

# The unregularized item, user and genre model. `fitted` and `tested` include each row's effects.
GENRE_MODEL = f"""
train AS (SELECT * FROM ratings LEFT JOIN movies USING (item_id) WHERE {VALID_RATING}),
overall AS (SELECT avg(rating) AS mu FROM train),
by_item AS (
    SELECT item_id, mu, count(*) AS item_n, avg(rating - mu) AS item_effect
    FROM (SELECT *, (FROM overall) AS mu FROM train) GROUP BY ALL),
by_user AS (
    SELECT user_id, count(*) AS user_n, avg(rating - mu - item_effect) AS user_effect
    FROM train JOIN by_item USING (item_id) GROUP BY ALL),
by_genres AS (
    SELECT genres AS genres_key, count(*) AS genres_n,
        avg(rating - mu - item_effect - user_effect) AS genres_effect
    FROM train JOIN by_item USING (item_id) JOIN by_user USING (user_id) GROUP BY ALL),
item_terms AS (
    SELECT item_id, mu, item_effect, genres_effect
    FROM by_item LEFT JOIN movies USING (item_id)
    JOIN by_genres ON genres IS NOT DISTINCT FROM genres_key),
fitted AS (
    SELECT *, mu + item_effect + user_effect + genres_effect AS pred
    FROM train JOIN item_terms USING (item_id) JOIN by_user USING (user_id)),
tested AS (
    SELECT *, mu + item_effect + user_effect + genres_effect AS pred
    FROM probe_ratings JOIN item_terms USING (item_id) JOIN by_user USING (user_id)
    WHERE isfinite(rating)),
by_hour AS (
    SELECT {HOUR} AS hour_key, count(*) AS hour_n, avg(rating - pred) AS hour_effect
    FROM fitted GROUP BY ALL),
by_weekday AS (
    SELECT {WEEKDAY} AS weekday_key, count(*) AS weekday_n, avg(rating - pred) AS weekday_effect
    FROM fitted GROUP BY ALL)"""

JOIN_TIME_EFFECTS = f"""
    LEFT JOIN by_hour ON {HOUR} IS NOT DISTINCT FROM hour_key
    LEFT JOIN by_weekday ON {WEEKDAY} IS NOT DISTINCT FROM weekday_key"""

# The regularized model with penalty 14. Fits user effects `u`, then item effects `m`.
REGULARIZED_MODEL = f"""
overall AS (SELECT avg(rating) AS mu FROM ratings WHERE {VALID_RATING}),
train AS (SELECT *, (FROM overall) AS mu FROM ratings WHERE {VALID_RATING}),
test AS (SELECT *, (FROM overall) AS mu FROM probe_ratings WHERE {VALID_RATING}),
by_user AS (
    SELECT user_id, count(*) AS user_n, sum(rating - mu) / (count(*) + 14) AS u
    FROM train GROUP BY ALL),
by_item AS (
    SELECT item_id, count(*) AS item_n, sum(rating - mu - u) / (count(*) + 14) AS m
    FROM train JOIN by_user USING (user_id) GROUP BY ALL),
fitted AS (
    SELECT *, mu + u + m AS pred
    FROM train JOIN by_user USING (user_id) JOIN by_item USING (item_id))"""

_PARSE_INTEGER = "TRY_CAST(regexp_extract(fields[{}], '^ *(-?[0-9]+) *$', 1) AS BIGINT)"

PARSED_RATING_LINES = f"""
parsed_ratings AS (
    SELECT line_no, {_PARSE_INTEGER.format(1)} AS user_id, {_PARSE_INTEGER.format(2)} AS item_id,
        CASE WHEN TRY_CAST(regexp_extract(fields[3], '^ *(-?[0-9]+)([.][0-9]+)? *$', 1) AS BIGINT)
            IS NOT NULL THEN TRY_CAST(fields[3] AS DOUBLE) END AS rating,
        {_PARSE_INTEGER.format(4)} AS ts,
        CASE WHEN coalesce(trim(line, ' '), '') = '' THEN 'empty'
            WHEN len(fields) <> 4 THEN 'field_count'
            WHEN user_id IS NULL OR item_id IS NULL OR rating IS NULL OR ts IS NULL
            THEN 'bad_number' ELSE 'loaded' END AS status
    FROM (SELECT *, string_split(line, '::') AS fields FROM rating_lines))"""

# `delivered` deduplicates by `item_id`, keeping the last valid line for each movie.
PARSED_MOVIE_LINES = f"""
parsed_movies AS (
    SELECT line_no, {_PARSE_INTEGER.format(1)} AS item_id, coalesce(fields[2], '') AS title,
        coalesce(array_to_string(fields[3:], '::'), '') AS genres
    FROM (SELECT *, string_split(line, '::') AS fields FROM movie_lines WHERE line IS NOT NULL)),
delivered AS (
    SELECT item_id, title, genres FROM parsed_movies WHERE item_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY item_id))"""
