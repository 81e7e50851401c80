"""Readers for the rating service's Parquet tables, with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.storage import escape_glob

RATING_COLUMNS = "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT"
_LINE_COLUMNS = "line_no BIGINT, line STRING"

SCHEMAS = {
    "ratings": f"row_id BIGINT, {RATING_COLUMNS}",
    "probe_ratings": f"row_id BIGINT, {RATING_COLUMNS}",
    "later_ratings": f"row_id BIGINT, {RATING_COLUMNS}",
    "movies": "item_id BIGINT, title STRING, genres STRING",
    "rating_lines": _LINE_COLUMNS,
    "movie_lines": _LINE_COLUMNS,
    "rating_feed": f"event_id BIGINT, {RATING_COLUMNS}, received_at TIMESTAMP_LTZ",
    "score_requests": "request_id BIGINT, user_id BIGINT, item_id BIGINT, ts BIGINT",
}

FILES_PER_BATCH_SETTING = "spark.halfstar.filesPerBatch"


@dataclass(frozen=True)
class Tables:
    """The input tables in a folder, each stored as a file or subfolder named ``NAME.parquet``."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        path = f"{escape_glob(self.folder)}/{name}.parquet"
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream of existing and newly arriving files.

        Each micro-batch processes all new files, unless limited by ``files_per_batch`` or
        ``spark.halfstar.filesPerBatch``.
        """
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_files := files_per_batch or self.spark.conf.get(
            FILES_PER_BATCH_SETTING, None
        ):
            reader = reader.option("maxFilesPerTrigger", max_files)
        # The streaming file source only accepts a single file as a glob pattern, hence the braces.
        return reader.parquet(f"{escape_glob(self.folder)}/{{{name}.parquet}}")

    @property
    def ratings(self) -> DataFrame:
        """The rating log used to train models. ``row_id`` is unique."""
        return self.read("ratings")

    @property
    def probe_ratings(self) -> DataFrame:
        """Holdout ratings collected outside the log for model evaluation. ``row_id`` is unique."""
        return self.read("probe_ratings")

    @property
    def movies(self) -> DataFrame:
        """The movie dimension table. ``item_id`` is unique."""
        return self.read("movies")
