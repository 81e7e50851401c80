"""Helpers for inspecting a local session's checkpoint and shuffle files."""

import os
import time

from pyspark.sql import SparkSession

from halfstar.sources.storage import shared_folder


def list_checkpoints(spark: SparkSession) -> set[str]:
    """Return the names of the session's checkpoints."""
    shared_folder(spark)
    return set(os.listdir(spark.sparkContext.getCheckpointDir().removeprefix("file:")))


def list_shuffle_ids(spark: SparkSession) -> set[str]:
    """Return the ids of shuffles with files on disk, after a short wait for pending cleanup."""
    time.sleep(0.3)
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    filenames = (
        name for path in local_dirs for _, _, files in os.walk(path) for name in files
    )
    return {name.split("_")[1] for name in filenames if name.startswith("shuffle_")}
