import gzip
import re
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from halfstar.operators.lookup import distinct_keys
from halfstar.session import create_small_dataframe
from halfstar.sources import incremental, storage
from halfstar.sources.incremental import AppendTable, SnapshotTable, UpsertTable
from tests.comparison import assert_rows_equal, to_tuples

SCHEMA = "id BIGINT, version BIGINT, value STRING"


def make_failing_df(spark):
    return spark.range(5, 7).filter("assert_true(id < 6) IS NULL")


def list_input_batches(table):
    return {Path(file).parents[2].name for file in table.read().inputFiles()}


def test_intermediate_results_are_checkpointed_to_shared_folder(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    df, metrics = storage.materialize_with_metrics(spark.range(5), total=F.sum("id"))
    assert (df.count(), metrics) == (5, {"total": 10})
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before) == 1


def test_output_root_and_job_folder_are_configurable(spark):
    session = spark.newSession()
    checkpoint_dir = Path(session.conf.get("spark.checkpoint.dir"))
    assert Path(storage.job_folder(session, "job")).parent == checkpoint_dir / "outputs"
    session.conf.set(storage.OUTPUT_ROOT_SETTING, "/results/")
    first, second = (storage.job_folder(session, "job") for _ in range(2))
    assert first != second and first.startswith("/results/job-")
    session.conf.set(storage.JOB_FOLDER_SETTING, "/nightly")
    assert storage.job_folder(session, "job") == "/nightly/job"


def test_folder_name_is_not_treated_as_glob_pattern(spark, tmp_path):
    storage.write_table(spark.range(7, 8), f"{tmp_path}/out1 a", "table")
    folder = f"{tmp_path}/out[1] {{a,b}}*"
    for row_count in (1, 2):
        assert (
            storage.write_table(spark.range(row_count), folder, "table").count()
            == row_count
        )
    assert_rows_equal(storage.read_table(spark, folder, "table"), [(0,), (1,)])
    append_table = AppendTable(spark, f"{folder}/growing", "id BIGINT")
    append_table.append(spark.range(1), 0)
    assert_rows_equal(append_table.read(), [(0,)])


def test_atomic_write_replaces_pointer_and_leaves_no_temp_file(spark, tmp_path):
    for text in ("first", "zweite Änderung"):
        storage.write_text_atomically(spark, f"file:{tmp_path}/a b/pointer", text)
        assert storage.read_text(spark, f"{tmp_path}/a b/pointer") == text
    assert [file.name for file in (tmp_path / "a b").iterdir()] == ["pointer"]


def test_append_table_works_on_viewfs_mount(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.test.link./data", tmp_path.as_uri()
    )
    table = AppendTable(spark, "viewfs://test/data/table", "id BIGINT")
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = MagicMock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(cluster_session)


def test_local_session_creates_checkpoint_dir_when_unset():
    local_session = MagicMock()
    local_session.conf.get.return_value = None
    local_session.sparkContext.getCheckpointDir.return_value = None
    local_session.sparkContext.master = "local[2]"
    folder = storage.shared_folder(local_session)
    assert Path(folder).is_dir()
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_overwrite_replaces_rows_without_deleting_files(spark, tmp_path):
    (tmp_path / "first").mkdir()
    (tmp_path / "first" / "various notes.txt").write_text("mine")
    storage.write_tables(str(tmp_path), first=spark.range(3), second=spark.range(2))
    files_before = set(tmp_path.rglob("*"))
    for value in range(10):
        storage.write_table(spark.range(value, value + 1), str(tmp_path), "first")
    assert_rows_equal(storage.read_table(spark, str(tmp_path), "first"), [(9,)])
    assert_rows_equal(storage.read_table(spark, str(tmp_path), "second"), [(0,), (1,)])
    assert set(tmp_path.rglob("*")) > files_before


def test_tables_are_readable_when_spark_success_marker_is_disabled(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    storage.write_table(session.range(1), str(tmp_path), "table")
    assert_rows_equal(storage.read_table(session, str(tmp_path), "table"), [(0,)])


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        storage.read_table(spark, str(tmp_path), "table")
    storage.write_table(spark.range(1), str(tmp_path), "table")
    with pytest.raises(PySparkException):
        storage.write_table(make_failing_df(spark), str(tmp_path), "table")
    assert_rows_equal(storage.read_table(spark, str(tmp_path), "table"), [(0,)])


def test_append_table_ignores_replayed_and_uncommitted_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), "id BIGINT")
    assert_rows_equal(table.read(), [])
    table.append(spark.range(2), 0)
    table.append(spark.range(2), 0)
    with pytest.raises(PySparkException):
        table.append(make_failing_df(spark), 1)
    assert_rows_equal(table.read(), [(0,), (1,)])

    table.append(spark.range(5, 7), 1)
    assert_rows_equal(table.read(), [(0,), (1,), (5,), (6,)])
    assert_rows_equal(table.read(before=1), [(0,), (1,)])


def test_upsert_table_keeps_highest_version_across_snapshots(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), SCHEMA, ["id"], ["version"], compact_every=2
    )
    table.start_from(
        lambda: create_small_dataframe(
            spark, [(1, 5, "start"), (1, 4, "older")], SCHEMA
        )
    )
    batches = [[(1, 3, "late"), (2, None, "new")], [(2, 0, "newer")], [(1, 5, "tie")]]
    for batch_id, rows in enumerate(batches):
        table.upsert(create_small_dataframe(spark, rows, SCHEMA), batch_id)
    table.upsert(create_small_dataframe(spark, [(3, 9, "replayed")], SCHEMA), 0)

    assert_rows_equal(table.read(), [(1, 5, "tie"), (2, 0, "newer")])
    assert_rows_equal(table.read(before=2), [(1, 5, "start"), (2, 0, "newer")])
    assert_rows_equal(
        table.read(matching=distinct_keys(spark.range(2, 4), "id")), [(2, 0, "newer")]
    )
    assert list_input_batches(table) == {"batch=1", "batch=2"}


def test_compaction_preserves_rows_and_files_and_allows_replay(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.compact()
    table.start_from(
        lambda: spark.range(50).selectExpr("id", "0 AS version", "'old' AS value")
    )
    for batch_id in range(3):
        table.upsert(
            create_small_dataframe(
                spark, [(batch_id % 2, batch_id + 1, "changed")], SCHEMA
            ),
            batch_id,
        )
    current_rows = to_tuples(table.read())
    previous_rows = to_tuples(table.read(2))
    files_before = set(tmp_path.rglob("*"))

    table.compact()
    assert (
        list_input_batches(table) == {"batch=1", "batch=2"}
        and set(tmp_path.rglob("*")) > files_before
    )
    assert_rows_equal(table.read(), current_rows)
    assert_rows_equal(table.read(before=2), previous_rows)
    assert (
        set(current_rows) - set(previous_rows) == {(0, 3, "changed")}
        and len(current_rows) == 50
    )


def test_add_is_idempotent_per_batch(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id BIGINT, n BIGINT, twice BIGINT", ["id"]
    )
    for batch_id in (0, 1, 1):
        increments = spark.range(batch_id, 2).withColumn("n", F.lit(3))
        table.add(increments, batch_id, {"twice": F.col("n") * 2})
    assert_rows_equal(table.read(), [(0, 3, 6), (1, 6, 12)])


def test_key_lookup_prunes_bucket_partitions(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(incremental, "ROWS_PER_BUCKET", 100)
    table = UpsertTable(spark, str(tmp_path), "id BIGINT, n BIGINT", ["id"])
    table.start_from(lambda: spark.range(3000).withColumn("n", F.lit(1)))
    table.add(spark.range(300).withColumn("n", F.lit(1)), 0)

    keys_df = create_small_dataframe(spark, [(5,), (2000,)], "id INT")
    result_df = table.read(before=1, matching=distinct_keys(keys_df, "id"))
    result_df.explain("formatted")
    assert_rows_equal(result_df, [(5, 2), (2000, 1)])
    pruning_pattern = (
        r"PartitionFilters: .*\(batch#\w+ < 1\).*bucket#\w+ IN \(([0-9,]+)\)"
    )
    buckets_read = re.search(pruning_pattern, capsys.readouterr().out)[1].split(",")
    assert len(buckets_read) <= 4 and len(table.read().inputFiles()) == 32 + 4


@pytest.mark.parametrize("precedence", [[], ["version"]])
def test_read_does_not_shuffle_snapshot(spark, tmp_path, monkeypatch, precedence):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["id"], precedence)
    table.start_from(
        lambda: spark.range(5000).selectExpr("id", "0 AS version", "'old' AS value")
    )
    table.upsert(
        create_small_dataframe(spark, [(1, 1, "new"), (-1, 1, "new")], SCHEMA), 0
    )

    top_k_spy = MagicMock(wraps=incremental.top_k)
    monkeypatch.setattr(incremental, "top_k", top_k_spy)
    assert_rows_equal(
        table.read().groupBy("value").count(), [("old", 4999), ("new", 2)]
    )
    assert sum(call.args[0].count() for call in top_k_spy.call_args_list) <= 3


def test_append_table_compaction_preserves_all_rows(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id BIGINT", ["id"], compact_every=2)
    for batch_id in range(8):
        table.append(
            table.not_yet_stored(spark.range(2 * batch_id + 2), batch_id), batch_id
        )
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    assert_rows_equal(table.read(), [(key,) for key in range(16)])
    assert table.read(before=7).count() == 14


def test_snapshot_table_does_not_list_superseded_batch_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(storage, "matching_paths")
    table = SnapshotTable(spark, str(tmp_path), "id BIGINT")
    for batch_id in (0, 1, 2, 1):
        table.replace(spark.range(batch_id), batch_id)
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert table.next_batch() == 3 and list_input_batches(table) == {"batch=2"}
