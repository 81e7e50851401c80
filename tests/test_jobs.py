"""Tests for batch job outputs and rerun behavior."""

from functools import partial
from pathlib import Path

import pytest

from halfstar import cli
from halfstar.functions.ratings import rmse
from halfstar.plans.maintenance import RunningItemEffects, split_by_arrival_time
from halfstar.queries import effects
from halfstar.queries.effects import REFRESH_ITEM_EFFECTS_SQL
from halfstar.queries.evaluation import BIAS_MODEL_COMPARISON_SQL
from halfstar.queries.profiling import ACTIVITY_HISTOGRAM_SQL, EXPLORATION_REPORT_SQL
from halfstar.queries.titles import TOP_TITLES_SQL
from halfstar.queries.trends import SMOOTHED_TREND_SQL
from halfstar.session import run_in_parallel
from halfstar.sources.incremental import UpsertTable
from halfstar.sources.storage import read_table
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.samples import write_tables, write_rows


def interrupt(*_):
    raise InterruptedError


def test_item_effects_handle_overlapping_replayed_and_interrupted_batches(
    spark, awkward, tmp_path, monkeypatch
):
    feed = awkward.read("rating_feed")
    early_events = feed.filter("event_id < 200")
    late_events = feed.filter("event_id >= 100")
    item_effects = RunningItemEffects(spark, str(tmp_path))
    item_effects.start_from(awkward.ratings)
    item_effects.absorb(late_events, 0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "upsert", interrupt)
        item_effects.absorb(early_events, 1)

    restarted = RunningItemEffects(spark, str(tmp_path))
    restarted.start_from(awkward.ratings.limit(0))
    for events, batch_id in [
        (early_events, 1),
        (early_events, 1),
        (late_events, 0),
        (feed, 2),
    ]:
        restarted.absorb(events, batch_id)
    assert_matches_sql(restarted.effects(), REFRESH_ITEM_EFFECTS_SQL, awkward.folder)


def test_split_by_arrival_time_yields_non_empty_batches_and_preserves_row_count(
    awkward,
):
    feed = awkward.read("rating_feed")
    batch_sizes = [batch.count() for batch in split_by_arrival_time(feed, 2)]
    assert min(batch_sizes) > 0 and sum(batch_sizes) == feed.count()


def test_queries_without_reference_sql_handle_empty_tables(spark, empty_folder):
    def make_count_task(query):
        return lambda: len(query(spark.newSession(), empty_folder).collect())

    queries_without_sql = [
        query
        for name, query in cli.get_available_queries().items()
        if f"{name.upper()}_SQL" not in query.__globals__
    ]
    assert max(run_in_parallel(spark, *map(make_count_task, queries_without_sql))) < 10


def test_cli_lists_and_runs_queries(spark, small_folder, tmp_path, capsys):
    cli.main(["list"])
    assert "five best-rated titles" in capsys.readouterr().out
    cli.main(["query", "top_titles", small_folder, "--output", f"{tmp_path}/top"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/top"), TOP_TITLES_SQL, small_folder
    )


def test_restarted_stream_processes_only_new_files_and_reuses_model(spark, tmp_path):
    def run_stream(output_name):
        job_args = [
            "--job-folder",
            f"{tmp_path}/job",
            "--output",
            f"{tmp_path}/{output_name}",
        ]
        cli.main(["query", "stream_score_requests", f"{tmp_path}/tables", *job_args])
        return spark.read.parquet(f"{tmp_path}/{output_name}").select(
            "request_id", "pred"
        )

    tables_dir = tmp_path / "tables"
    write_tables(tables_dir, ratings=[(0, 1, 1, 4.0, 0)], score_requests=[(1, 1, 1, 0)])
    assert_rows_equal(run_stream("first"), [(1, 4.0)])
    write_rows(
        tables_dir / "ratings.parquet" / "more.parquet", "ratings", [(1, 2, 2, 1.0, 0)]
    )
    write_rows(
        tables_dir / "score_requests.parquet" / "more.parquet",
        "score_requests",
        [(2, 1, 1, 0)],
    )
    assert_rows_equal(run_stream("second"), [(1, 4.0), (2, 4.0)])
    assert spark.read.parquet(f"{tmp_path}/job/answers/answers/batch=1").count() == 1


def test_unconverged_fit_records_status_and_raises(
    spark, small_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        effects, "fit_jointly", partial(effects.fit_jointly, max_iterations=1)
    )
    with pytest.raises(ArithmeticError, match="after 1 steps"):
        cli.main(
            ["query", "converged_effects", small_folder, "--job-folder", str(tmp_path)]
        )
    assert (
        read_table(spark, f"{tmp_path}/joint-fit", "convergence").first().converged
        is False
    )
