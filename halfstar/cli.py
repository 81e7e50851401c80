"""Command line: run queries and studies, manage model versions, and read published tables."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar import queries
from halfstar.defaults import SEED
from halfstar.models.store import ModelStore
from halfstar.plans.saved_models import MODEL_SETTING, TUNING_SETTING
from halfstar.plans.study import run_study
from halfstar.session import build_session
from halfstar.sources.named_tables import TABLE_PREFIX_SETTING, restore_tables
from halfstar.sources.storage import JOB_FOLDER_SETTING
from halfstar.sources.tables import FILES_PER_BATCH_SETTING

Query = Callable[[SparkSession, str], DataFrame]

# Options of the query command that map to Spark session config keys.
_CONFIG_OPTIONS = {
    "--job-folder": (
        JOB_FOLDER_SETTING,
        "keep tables here, and go on from earlier runs",
    ),
    "--model": (MODEL_SETTING, "folder of the factor model, or of one of its versions"),
    "--tuning": (
        TUNING_SETTING,
        "folder of the settings to train with, or to tune into",
    ),
    "--files-per-batch": (
        FILES_PER_BATCH_SETTING,
        "most files that a stream takes at once",
    ),
    "--table-prefix": (TABLE_PREFIX_SETTING, "how the names of catalog tables begin"),
}


def get_available_queries() -> dict[str, Query]:
    """Return the public functions of the modules in :mod:`halfstar.queries`, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module_info.name and not name.startswith("_"):
                queries_by_name[name] = function
    return queries_by_name


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given on the command line."""
    queries_by_name = get_available_queries()
    args = _build_parser(sorted(queries_by_name)).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)

    if args.command == "list":
        for name, query in queries_by_name.items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
    elif args.command == "study":
        scores = run_study(build_session(), args.source, args.output, args.seed)
        scores.orderBy("stage", scores["rmse"].desc()).show(truncate=False)
    elif args.command == "versions":
        store = ModelStore(build_session(), args.model)
        if args.set_live:
            store.set_live(args.set_live)
        store.history().drop("recipe", "seal").show(
            len(store.versions()), truncate=False
        )
    elif args.command == "sql":
        spark = build_session()
        restore_tables(spark, args.job_folder)
        spark.sql(args.statement).show(args.rows, truncate=60)
    elif args.output:
        queries_by_name[args.name](
            _create_query_session(args), args.tables
        ).write.parquet(args.output)
    else:
        queries_by_name[args.name](_create_query_session(args), args.tables).show(
            args.rows, truncate=60
        )


def _create_query_session(args: argparse.Namespace) -> SparkSession:
    spark = build_session().newSession()
    for config_key, _ in _CONFIG_OPTIONS.values():
        if value := getattr(args, config_key):
            spark.conf.set(config_key, value)
    return spark


def _build_parser(query_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="halfstar", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    query_parser = subparsers.add_parser("query", help="run one query")
    query_parser.add_argument(
        "name", choices=query_names, metavar="name", help="see the list command"
    )
    query_parser.add_argument("tables", help="folder of Parquet tables")
    query_parser.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    query_parser.add_argument(
        "--rows", type=int, default=30, help="number of rows to show"
    )
    for option, (config_key, help_text) in _CONFIG_OPTIONS.items():
        query_parser.add_argument(
            option, dest=config_key, metavar="VALUE", help=help_text
        )

    study_parser = subparsers.add_parser("study", help="run or resume a whole study")
    study_parser.add_argument("source", help="folder with the unpacked archive")
    study_parser.add_argument("output", help="folder for every stage's tables")
    study_parser.add_argument("--seed", type=int, default=SEED)

    versions_parser = subparsers.add_parser(
        "versions", help="list a factor model's versions, or roll back"
    )
    versions_parser.add_argument("model", help="folder of the factor model")
    versions_parser.add_argument(
        "--set-live", metavar="NAME", help="the version that queries are to use"
    )

    sql_parser = subparsers.add_parser(
        "sql", help="run Spark SQL on the tables that a job has published"
    )
    sql_parser.add_argument("job_folder", help="the --job-folder of earlier queries")
    sql_parser.add_argument("statement", nargs="?", default="SHOW TABLES")
    sql_parser.add_argument(
        "--rows", type=int, default=30, help="number of rows to show"
    )
    return parser
