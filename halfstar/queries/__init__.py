"""Ready-to-run jobs over a folder of the standard tables.

Every query is a function ``(spark, sf_dir) -> DataFrame``, where ``sf_dir`` is the folder that
:class:`halfstar.sources.tables.Tables` reads. A query that stores tables writes them to its
:func:`halfstar.sources.storage.job_folder`. Runs with the same job folder share state:
streams resume, and the factor queries use one set of tuned settings and one saved model.

Where a query has an exact result, a ``..._SQL`` constant beside it holds the equivalent
DuckDB SQL. The tests compare the two.
"""
