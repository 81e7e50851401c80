"""Register output tables in the Spark catalog for access through SQL or ``spark.table``.

Each entry is an external table that points at one complete version of the data. An overwrite writes
a new version and then updates the table location, so readers never see partial or mixed versions.
Because the tables are external, catalog operations never modify data files.

Without a metastore, catalog entries are lost when the application ends. Each job folder therefore
records its table locations so that :func:`restore_tables` can register them in a later application.
"""

import threading

from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.storage import (
    JOB_FOLDER_SETTING,
    current_version_path,
    escape_glob,
    matching_paths,
    qualify_path,
    read_text,
    write_text_atomically,
    write_table,
)

TABLE_PREFIX_SETTING = "spark.halfstar.tablePrefix"
DEFAULT_TABLE_PREFIX = "halfstar_"

# Tables without this comment are not owned by halfstar.
_TABLE_OWNER_COMMENT = "Maintained by halfstar"
# All sessions in an application share the catalog.
_CATALOG_LOCK = threading.Lock()
_POINTERS_DIR = "catalog"


def catalog_table_name(spark: SparkSession, name: str) -> str:
    """Prefix ``name`` with ``spark.halfstar.tablePrefix``, which may include a database."""
    return spark.conf.get(TABLE_PREFIX_SETTING, DEFAULT_TABLE_PREFIX) + name


def publish_table(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a new version of table ``name`` in ``folder`` and register it in the catalog."""
    written = write_table(frame, folder, name)
    register_table(
        frame.sparkSession, folder, name, catalog_table_name(frame.sparkSession, name)
    )
    return written


def register_table(
    spark: SparkSession, folder: str, name: str, catalog_table: str
) -> None:
    """Register the current version of a stored table as ``catalog_table``.

    As with any Spark table, a session that has read it sees the change after ``REFRESH TABLE``.
    """
    version_path = current_version_path(spark, folder, name)
    if version_path is None:
        raise FileNotFoundError(f"{folder} has no complete table {name}")
    _set_table_location(spark, catalog_table, version_path)
    if job_path := spark.conf.get(JOB_FOLDER_SETTING, None):
        root = qualify_path(spark, job_path) + "/"
        location = qualify_path(spark, version_path)
        if location.startswith(root):
            pointer_name = catalog_table.removeprefix(catalog_table_name(spark, ""))
            write_text_atomically(
                spark,
                f"{root}{_POINTERS_DIR}/{pointer_name}.txt",
                location.removeprefix(root),
            )


def restore_tables(spark: SparkSession, job_path: str) -> list[str]:
    """Register a job folder's last published tables in the catalog and return their names.

    Names use this session's prefix. The folder may have been moved, and is not modified.
    """
    names = []
    for pointer_path in sorted(
        matching_paths(spark, f"{escape_glob(job_path)}/{_POINTERS_DIR}/*.txt")
    ):
        names.append(
            catalog_table_name(
                spark, pointer_path.rpartition("/")[2].removesuffix(".txt")
            )
        )
        _set_table_location(
            spark, names[-1], f"{job_path}/{read_text(spark, pointer_path)}"
        )
    return names


def _set_table_location(
    spark: SparkSession, catalog_table: str, version_path: str
) -> None:
    location = escape_glob(qualify_path(spark, version_path))
    schema = spark.read.parquet(location).schema
    with _CATALOG_LOCK:
        if spark.catalog.tableExists(catalog_table):
            table = spark.catalog.getTable(catalog_table)
            if (table.tableType, table.description) != (
                "EXTERNAL",
                _TABLE_OWNER_COMMENT,
            ):
                raise ValueError(
                    f"{catalog_table} is another job's table; set {TABLE_PREFIX_SETTING}"
                )
            columns = [
                (column.name, column.dataType)
                for column in spark.catalog.listColumns(catalog_table)
            ]
            if columns == [
                (field.name, field.dataType.simpleString()) for field in schema
            ]:
                spark.sql(
                    "ALTER TABLE IDENTIFIER(?) SET LOCATION ?",
                    args=[catalog_table, location],
                )
                return
            spark.sql("DROP TABLE IDENTIFIER(?)", args=[catalog_table])
        spark.catalog.createTable(
            catalog_table, location, "parquet", schema, _TABLE_OWNER_COMMENT
        )
