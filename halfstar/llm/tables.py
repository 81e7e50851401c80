"""Read the Parquet tables of a text corpus."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.storage import escape_glob

TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**21


def read_corpus_table(
    spark: SparkSession, folder: str, name: str, *extra_columns: str
) -> DataFrame:
    """Read the standard columns and ``extra_columns`` from the file or folder ``<name>.parquet``.

    Also lowers the session's Arrow batch byte limit unless it is already set. The JVM and Python
    each hold several copies of a batch, so 10,000 documents per batch can use a lot of memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return spark.read.parquet(f"{escape_glob(folder)}/{name}.parquet").select(
        *TABLE_COLUMNS[name], *extra_columns
    )
