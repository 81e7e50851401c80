"""From raw documents to packed token ids: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the session, the previous stage's output, and the input tables folder. All but the
last return the ``documents`` schema. Every stage ignores and drops extra columns regardless of
their names, processes texts of any length without truncation, and returns no rows for empty input.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm import queries
from halfstar.llm.decontamination import mark_contamination
from halfstar.llm.mixing import plan_mix, repeat_rows
from halfstar.llm.near_duplicates import group_near_duplicates
from halfstar.llm.tables import TABLE_COLUMNS, read_corpus_table
from halfstar.llm.words import BY_WHITESPACE
from halfstar.session import build_session
from halfstar.sources.storage import (
    JOB_FOLDER_SETTING,
    current_version_path,
    job_folder,
    read_table,
    write_table,
)

_LOG = logging.getLogger("halfstar.llm.pipeline")
_DOCUMENT = list(TABLE_COLUMNS["documents"])


def keep_good_quality(
    spark: SparkSession, docs: DataFrame, tables_folder: str
) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``. Keep all if there are none.

    Only the text is scored, with null treated as empty, so duplicate rows are kept or dropped
    together. The threshold is inclusive. Labels with a null id or quality are not used in training.
    """
    score = queries.quality_score(
        docs, read_corpus_table(spark, tables_folder, "labels")
    )
    return docs.select(_DOCUMENT).filter(score >= queries.MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, tables_folder: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact and near duplicates.

    Null ids sort last. Exactly one row is kept on ties, even if the rows are identical.
    Null, empty and blank texts are treated as duplicates of each other.
    """
    return group_near_duplicates(docs).filter("keep").select(_DOCUMENT)


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, tables_folder: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a ``benchmark`` item, or the whole item.

    Null and empty texts never match, on either side. Ids are ignored, so duplicate rows are kept
    or dropped together, and items with a null id are still matched.
    """
    benchmark = read_corpus_table(spark, tables_folder, "benchmark")
    marked = mark_contamination(docs, benchmark, queries.BENCHMARK_MATCHING)
    return marked.filter(F.col("n_hit") == 0).select(_DOCUMENT)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_folder: str) -> DataFrame:
    """Downsample or upsample each source to its target size. Upsampled rows keep their id.

    A null source is treated as a separate source, and a null or empty text has size 0. Every
    duplicate row counts towards its source's size.
    """
    word_count = BY_WHITESPACE.count("text")
    mix_plan = plan_mix(docs, word_count, queries.source_targets, queries.MAX_REPEATS)
    return repeat_rows(mix_plan).select(_DOCUMENT)


def pack_tokens(spark: SparkSession, docs: DataFrame, tables_folder: str) -> DataFrame:
    """Write each row's token ids to files, and return its location, length and checksum.

    Rows are written in id order, nulls last, including duplicates. A null or empty text produces
    only the end token id.
    """
    return queries.packed(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", pack_tokens),
]


def run(
    spark: SparkSession, tables_folder: str, output: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, persisting each result as the input of the next stage.

    If an ``output`` folder is given, stages already completed in it are skipped, so an interrupted
    run resumes where it stopped. Use a new folder whenever the input tables change.
    """
    output_folder = output or job_folder(spark, "corpus")
    docs = read_corpus_table(spark, tables_folder, "documents")
    is_finished = output is not None
    for name, stage in STAGES:
        is_finished = (
            is_finished and current_version_path(spark, output_folder, name) is not None
        )
        if is_finished:
            _LOG.info("stage %s is already finished", name)
            docs = read_table(spark, output_folder, name)
        else:
            _LOG.info("running stage %s", name)
            docs = write_table(stage(spark, docs, tables_folder), output_folder, name)
    return docs


def main() -> None:
    """Run or resume the pipeline, and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder of Parquet tables")
    parser.add_argument(
        "output", help="folder for every stage's table, and for the token files"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    _LOG.setLevel(logging.INFO)

    spark = build_session({JOB_FOLDER_SETTING: args.output})
    run(spark, args.tables, args.output)
    for name, _ in STAGES:
        print(f"{name:28}{read_table(spark, args.output, name).count():>15,} rows")


if __name__ == "__main__":
    main()
