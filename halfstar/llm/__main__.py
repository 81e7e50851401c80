"""Run one corpus query over a folder of Parquet tables."""

import argparse
import logging
from collections.abc import Sequence

from halfstar.llm import queries
from halfstar.session import build_session
from halfstar.sources.storage import JOB_FOLDER_SETTING

QUERIES = (
    queries.quality_scores,
    queries.language_model_scores,
    queries.license_notices,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.mix_sources,
    queries.pack_tokens,
    queries.archive_pages,
    queries.nearest_vectors,
    queries.filter_interactions,
    queries.hard_negatives,
    queries.shuffled_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="halfstar.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("tables", help="folder of Parquet tables")
    parser.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    parser.add_argument("--job-folder", help="keep the archives or token files here")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)

    spark = build_session().newSession()
    if args.job_folder:
        spark.conf.set(JOB_FOLDER_SETTING, args.job_folder)
    result = queries_by_name[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
