"""Durable storage for intermediate results and output tables.

All I/O uses the Hadoop file system for the given path, so the same code runs locally, on HDFS and
on object stores, and tolerates executor loss.

An output table is a folder of numbered versions (``NAME/v1``, ``NAME/v2`` and so on), each plain
Parquet. Readers use the latest complete version. A rerun therefore replaces a table atomically, a
failed write leaves the previous version current, and no table is ever deleted. Paths are treated
as literals, never as glob patterns.
"""

import logging
import re
import tempfile
import uuid
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from halfstar.session import run_in_parallel

OUTPUT_ROOT_SETTING = "spark.halfstar.outputRoot"
JOB_FOLDER_SETTING = "spark.halfstar.jobFolder"

_LOG = logging.getLogger(__name__)
_STEPS_PER_TABLE = 6
_COMPLETE = "_SUCCESS"
# File systems where a rename can atomically overwrite a file.
_RENAMING_SCHEMES = ("hdfs", "viewfs")
_VERSION = re.compile(rf"/v([0-9]+)(/{_COMPLETE})?$")


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="halfstar-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def job_folder(spark: SparkSession, job_name: str) -> str:
    """Return the output folder for a job's tables.

    If ``spark.halfstar.jobFolder`` is set, use its ``job_name`` subfolder so that later runs can
    reuse the tables. Otherwise every run gets a new folder.
    """
    root = spark.conf.get(JOB_FOLDER_SETTING, None)
    return f"{root.rstrip('/')}/{job_name}" if root else new_run_folder(spark, job_name)


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path under ``spark.halfstar.outputRoot`` or the shared ``outputs`` folder."""
    root = (
        spark.conf.get(OUTPUT_ROOT_SETTING, None) or f"{shared_folder(spark)}/outputs"
    )
    folder = f"{root.rstrip('/')}/{job_name}-{uuid.uuid4().hex}"
    _LOG.info("tables of this run go to %s", folder)
    return folder


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared folder, truncating its lineage.

    Its shuffle files are cleaned up eagerly, as Spark would otherwise keep them until the driver
    runs garbage collection.
    """
    shared_folder(frame.sparkSession)
    # A new DataFrame gets its own shuffles, so no other job can be reading them.
    frame_copy = frame.select("*")
    checkpoint = frame_copy.checkpoint()
    source_rdd = frame_copy._jdf.queryExecution().toRdd().dependencies().head().rdd()
    source_rdd.cleanShuffleDependencies(False)
    return checkpoint


class Checkpoints:
    """Manage a loop's checkpoints. Each replaces the previous one to bound disk usage.

    When used as a context manager, the final checkpoint is also deleted on exit.
    """

    def __init__(self) -> None:
        self._made: list[DataFrame] = []

    def advance(self, frame: DataFrame) -> DataFrame:
        """:func:`materialize` the DataFrame and delete earlier checkpoints.

        DataFrames returned by earlier calls can no longer be read.
        """
        checkpoint = self.add(frame)
        self.remove_all_but(checkpoint)
        return checkpoint

    def add(self, frame: DataFrame) -> DataFrame:
        """:func:`materialize` the DataFrame without deleting earlier checkpoints."""
        self._made.append(checkpoint := materialize(frame))
        return checkpoint

    def add_with(
        self, frame: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :meth:`add`, but also collect metrics using :func:`materialize_with_metrics`."""
        checkpoint, metric_values = materialize_with_metrics(frame, **metrics)
        self._made.append(checkpoint)
        return checkpoint, metric_values

    def remove_all_but(self, kept: DataFrame | None) -> None:
        """Delete all checkpoints created by this instance except ``kept``."""
        for checkpoint in self._made:
            if checkpoint is not kept:
                path = (
                    checkpoint._jdf.queryExecution()
                    .logical()
                    .rdd()
                    .getCheckpointFile()
                    .get()
                )
                file_system, hadoop_path = _resolve(checkpoint.sparkSession, path)
                file_system.delete(hadoop_path, True)
        self._made = [checkpoint for checkpoint in self._made if checkpoint is kept]

    def __enter__(self) -> "Checkpoints":
        return self

    def __exit__(self, *_: object) -> None:
        self.remove_all_but(None)


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute aggregate metrics in the same pass."""
    observation = Observation()
    observed = frame.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed), observation.get


def materialize_as_table(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but as Parquet: slower to write, but supports column pruning."""
    return write_table(
        frame, shared_folder(frame.sparkSession), f"step-{uuid.uuid4().hex}"
    )


def checkpoint_iteration(frame: DataFrame, step: int) -> DataFrame:
    """Return the DataFrame for the next iteration, materializing it as a table every few steps.

    Checkpoints preserve Spark's size estimate, and each join multiplies estimates. In a loop, the
    estimate's digit count grows exponentially until planning stalls. Writing a table resets it.
    """
    return frame if step % _STEPS_PER_TABLE else materialize_as_table(frame)


def write_table(
    frame: DataFrame, folder: str, name: str, *partition_by: str
) -> DataFrame:
    """Write the DataFrame as a new version of table ``name`` and read it back."""
    spark = frame.sparkSession
    path = next_version_path(spark, folder, name)
    frame.write.parquet(
        path, mode="errorifexists", partitionBy=list(partition_by) or None
    )
    # Spark normally writes the _SUCCESS marker itself, but clusters can disable that.
    mark_complete(spark, path)
    return spark.read.schema(frame.schema).parquet(escape_glob(path))


def write_tables(folder: str, **frames: DataFrame) -> dict[str, DataFrame]:
    """Write independent tables concurrently, using each keyword as the table name."""
    if not frames:
        return {}
    spark = next(iter(frames.values())).sparkSession
    write_jobs = [
        partial(write_table, frame, folder, name) for name, frame in frames.items()
    ]
    return dict(zip(frames, run_in_parallel(spark, *write_jobs), strict=True))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the current version of a table written by :func:`write_table`."""
    path = current_version_path(spark, folder, name)
    if path is None:
        raise FileNotFoundError(f"{folder} has no complete table {name}")
    return spark.read.parquet(escape_glob(path))


def current_version_path(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of a table's latest complete version, or ``None`` if there is none."""
    versions = _version_numbers(spark, f"{folder}/{name}", _COMPLETE)
    return f"{folder}/{name}/v{max(versions)}" if versions else None


def next_version_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return an unused path for a table's next version. Readers ignore it until marked complete."""
    return f"{folder}/{name}/v{max(_version_numbers(spark, f'{folder}/{name}'), default=0) + 1}"


def table_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the data file sizes for each table's current version, keyed by relative path."""
    markers = matching_paths(spark, f"{escape_glob(folder)}/*/v*/{_COMPLETE}")
    sizes = {}
    for name in {
        marker.split("/")[-3] for marker in markers if _VERSION.search(marker)
    }:
        version_path = current_version_path(spark, folder, name)
        file_system, hadoop_path = _resolve(spark, version_path)
        for status in file_system.listStatus(hadoop_path):
            if not (file_name := status.getPath().getName()).startswith(("_", ".")):
                sizes[f"{version_path.removeprefix(folder)[1:]}/{file_name}"] = (
                    status.getLen()
                )
    return sizes


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small file, such as a pointer. Readers never see partial content."""
    file_system, hadoop_path = _resolve(spark, path)
    scheme = file_system.getUri().getScheme()
    suffix = f".{uuid.uuid4().hex}.draft"
    if scheme == "file":
        # Bypass Hadoop: it adds a checksum file that can't be updated atomically with the data.
        local_path = Path(file_system.makeQualified(hadoop_path).toUri().getPath())
        local_path.parent.mkdir(parents=True, exist_ok=True)
        temp_path = Path(f"{local_path}{suffix}")
        temp_path.write_text(text, encoding="utf-8")
        temp_path.replace(local_path)
    elif scheme in _RENAMING_SCHEMES:
        temp_path = hadoop_path.suffix(suffix)
        _write_file(file_system, temp_path, text)
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        context.rename(temp_path, hadoop_path, options)
    else:
        # Object store uploads only become visible once complete.
        _write_file(file_system, hadoop_path, text)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Add the scheme and authority to a path so that it resolves identically on every machine."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob pattern."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(hadoop_path)
    ]


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/{_COMPLETE}")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create a ``_SUCCESS`` marker to indicate that the folder is fully written."""
    file_system, hadoop_path = _resolve(spark, f"{folder}/{_COMPLETE}")
    file_system.createNewFile(hadoop_path)


def _version_numbers(
    spark: SparkSession, table_path: str, marker: str = ""
) -> list[int]:
    """List a table's version numbers, optionally only those with the given marker file."""
    paths = matching_paths(spark, f"{escape_glob(table_path)}/v*/{marker}")
    return [int(match[1]) for match in map(_VERSION.search, paths) if match]


def _write_file(file_system: Any, hadoop_path: Any, text: str) -> None:
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
