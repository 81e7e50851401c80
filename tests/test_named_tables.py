import pytest
from pyspark.errors import PySparkException

from halfstar import cli
from halfstar.queries import effects
from halfstar.sources.named_tables import (
    TABLE_PREFIX_SETTING,
    publish_table,
    register_table,
    restore_tables,
)
from halfstar.sources.storage import JOB_FOLDER_SETTING, write_table
from tests.comparison import assert_matches_sql, assert_rows_equal


def test_rerun_does_not_duplicate_published_predictions(spark, small_folder, tmp_path):
    session = spark.newSession()
    session.sql("CREATE DATABASE nightly LOCATION ?", args=[str(tmp_path / "database")])
    session.conf.set(JOB_FOLDER_SETTING, str(tmp_path))
    session.conf.set(TABLE_PREFIX_SETTING, "nightly.")
    for _ in range(2):
        effects.write_predictions(session, small_folder)
    predictions_df = spark.table("nightly.predictions")
    assert_matches_sql(predictions_df, effects.WRITE_PREDICTIONS_SQL, small_folder)


def test_published_table_reflects_new_rows_and_schema_but_not_failed_writes(
    spark, tmp_path
):
    folder = str(tmp_path / "it's [a] 100% odd name")
    for row_count in (3, 1):
        publish_table(spark.range(row_count), folder, "numbers")
        assert spark.table("halfstar_numbers").count() == row_count
    with pytest.raises(PySparkException):
        publish_table(
            spark.range(9).filter("assert_true(id < 6) IS NULL"), folder, "numbers"
        )
    assert_rows_equal(spark.table("halfstar_numbers"), [(0,)])

    files_before = set(tmp_path.rglob("*"))
    publish_table(
        spark.range(1).selectExpr("'a' AS letter", "array(id) AS ids"),
        folder,
        "numbers",
    )
    assert_rows_equal(spark.table("halfstar_numbers"), [("a", [0])])
    assert set(tmp_path.rglob("*")) > files_before


def test_register_table_does_not_overwrite_another_jobs_table(spark, tmp_path):
    spark.range(2).write.saveAsTable("theirs", path=str(tmp_path / "theirs"))
    write_table(spark.range(5), str(tmp_path), "ours")
    with pytest.raises(ValueError, match="another job's table"):
        register_table(spark, str(tmp_path), "ours", "theirs")
    assert spark.table("theirs").count() == 2


def test_restores_last_published_tables_from_moved_job_folder(spark, tmp_path, capsys):
    job_dir = tmp_path / "job [1]"
    moved_dir = tmp_path / "it's [a] 100% new place"
    writer_session = spark.newSession()
    writer_session.conf.set(JOB_FOLDER_SETTING, f"{job_dir}/")
    writer_session.conf.set(TABLE_PREFIX_SETTING, "gone_")
    assert restore_tables(spark, str(job_dir)) == []
    for row_count in (3, 421):
        publish_table(writer_session.range(row_count), f"{job_dir}/scoring", "scores")
    write_table(writer_session.range(7), f"{job_dir}/scoring", "scores")
    publish_table(writer_session.range(1), f"{job_dir} and more", "elsewhere")
    job_dir.rename(moved_dir)

    cli.main(["sql", str(moved_dir), "SELECT count(*) FROM halfstar_scores"])
    assert "421" in capsys.readouterr().out
    assert restore_tables(spark, str(moved_dir)) == ["halfstar_scores"]
