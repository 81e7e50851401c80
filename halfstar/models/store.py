"""A store of immutable factor model versions with lineage metadata.

Each version is a folder holding the full model, the events it was updated with, and a metadata
record. The record is written last, which commits the version atomically. An incremental update
creates a child version. Only the pointer to the live version is mutable, so a rollback needs no
retraining or deletion. A store must have a single writer.

Spark reads whatever files a folder contains, so a missing file would silently turn known users
into unknown ones. The record therefore holds a digest of the files (``seal``), which is verified
whenever the version is used.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import asdict, astuple, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.factors import FactorModel
from halfstar.operators.entities import EVENT_COLUMNS
from halfstar.operators.lookup import Lookup
from halfstar.session import run_in_parallel, create_small_dataframe
from halfstar.sources.fingerprints import digest, fingerprint, seal
from halfstar.sources.storage import (
    exists,
    escape_glob,
    matching_paths,
    read_table,
    read_text,
    write_text_atomically,
    write_tables,
)

_VERSIONS_DIR = "versions"
_RECORD_FILE = "record.json"
_LIVE_POINTER_FILE = "live.txt"
_EVENTS = "events"
_HISTORY_SCHEMA = (
    "number INT, version STRING, step STRING, parent STRING, training_input STRING, "
    "recipe STRING, n_added BIGINT, n_rows BIGINT, seal STRING, is_live BOOLEAN, "
    "is_intact BOOLEAN"
)


class ModelIntegrityError(RuntimeError):
    """Raised when a version's files have changed since it was saved."""


@dataclass(frozen=True, order=True)
class ModelVersion:
    """The metadata record of a model version.

    The first version created by a ``step`` is named after it; later ones get a numeric suffix.
    ``training_input`` is the fingerprint of the root ancestor's training data, if known.
    ``recipe`` is a digest of everything that determined the version, so rerunning a step on the
    same input reuses it. ``n_added`` counts the ratings this version added, and ``n_rows`` is the
    cumulative total. ``seal`` is a digest of its files; without one, the integrity check is skipped.
    """

    number: int
    name: str
    step: str
    parent: str | None
    training_input: str | None
    recipe: str
    n_added: int
    n_rows: int
    seal: str | None = None


@dataclass(frozen=True)
class ModelStore:
    """Manages the versions of a factor model stored in one folder."""

    spark: SparkSession
    folder: str

    @classmethod
    def locate(
        cls, spark: SparkSession, path: str
    ) -> tuple[ModelStore, ModelVersion | None]:
        """Resolve a version or store path to ``(store, version)``, defaulting to the live version."""
        if not exists(spark, f"{path}/{_RECORD_FILE}"):
            store = cls(spark, path)
            return store, store.live
        folder, _, name = path.rstrip("/").rpartition(f"/{_VERSIONS_DIR}/")
        store = cls(spark, folder)
        return store, store.version(name)

    def path(self, name: str) -> str:
        """Return the folder that holds a version's tables."""
        return f"{self.folder}/{_VERSIONS_DIR}/{name}"

    def version(self, name: str) -> ModelVersion:
        """Return the metadata record of the named version."""
        if not exists(self.spark, f"{self.path(name)}/{_RECORD_FILE}"):
            raise LookupError(f"{self.folder} has no version {name}")
        return self._record(f"{self.path(name)}/{_RECORD_FILE}")

    def versions(self) -> list[ModelVersion]:
        """Return all version records, oldest first."""
        pattern = f"{escape_glob(self.folder)}/{_VERSIONS_DIR}/*/{_RECORD_FILE}"
        return sorted(map(self._record, matching_paths(self.spark, pattern)))

    def history(self) -> DataFrame:
        """Return all version records as a DataFrame, with ``is_live`` and ``is_intact`` flags."""
        live = self.live
        rows = [(*astuple(v), v == live, self._is_intact(v)) for v in self.versions()]
        return create_small_dataframe(self.spark, rows, _HISTORY_SCHEMA)

    def lineage(self, name: str) -> list[ModelVersion]:
        """Return a version's ancestors, oldest first, followed by the version itself."""
        chain = [self.version(name)]
        while chain[0].parent is not None:
            chain.insert(0, self.version(chain[0].parent))
        return chain

    def load(self, name: str) -> FactorModel:
        """Verify the named version and load its model."""
        self.verify(name)
        return FactorModel.load(self.spark, self.path(name))

    def table(self, name: str, table_name: str) -> DataFrame:
        """Verify the named version and read one of its tables, such as a stored report."""
        self.verify(name)
        return read_table(self.spark, self.path(name), table_name)

    def verify(self, name: str) -> None:
        """Raise ``ModelIntegrityError`` if the version's files have changed since it was saved."""
        if not self._is_intact(self.version(name)):
            raise ModelIntegrityError(
                f"the files of {self.path(name)} have changed since it was saved. "
                "Restore them, make it anew, or put another version into service"
            )

    def learned_events(self, name: str) -> Lookup:
        """Return the events applied by a version and its ancestors, one row per event."""
        updates = self.lineage(name)[1:]
        tables = (self.table(update.name, _EVENTS) for update in updates)
        events = reduce(
            DataFrame.unionByName,
            tables,
            create_small_dataframe(self.spark, [], EVENT_COLUMNS),
        )
        return Lookup(events, ("event_id",), sum(update.n_added for update in updates))

    @property
    def live(self) -> ModelVersion | None:
        """The version currently being served, or ``None`` if none has been set."""
        pointer = f"{self.folder}/{_LIVE_POINTER_FILE}"
        return (
            self.version(read_text(self.spark, pointer))
            if exists(self.spark, pointer)
            else None
        )

    def set_live(self, name: str) -> None:
        """Verify the named version and make it live, as either a promotion or a rollback."""
        self.verify(name)
        write_text_atomically(self.spark, f"{self.folder}/{_LIVE_POINTER_FILE}", name)

    def add_trained(
        self,
        step: str,
        training_input: str | None,
        params: object,
        fit_fn: Callable[[], FactorModel],
    ) -> ModelVersion:
        """Get or create the version for this input and ``params``, calling ``fit_fn`` only if needed."""
        cache_key = digest(step, training_input, params)
        return self._made_by(cache_key) or self._add(
            step, None, training_input, cache_key, fit_fn(), {}
        )

    def add_copy(self, step: str, model: FactorModel) -> ModelVersion:
        """Get or create a version that holds a copy of an external model."""
        content_key = fingerprint(model.users.frame, model.items.frame), model.biases.mu
        return self.add_trained(step, None, content_key, lambda: model)

    def add_child(
        self,
        step: str,
        parent: ModelVersion,
        events: DataFrame,
        update_fn: Callable[[], FactorModel],
        **reports: Callable[[], DataFrame],
    ) -> ModelVersion:
        """Get or create the version that results from updating ``parent`` with ``events``.

        ``events`` must already be deduplicated. ``update_fn`` is called only if no matching intact
        version exists. ``reports`` are stored with the new version as tables.
        """
        cache_key = digest(step, parent.recipe, fingerprint(events))
        if existing := self._made_by(cache_key, parent.name):
            return existing
        model = update_fn()
        biases = replace(model.biases, n_rows=parent.n_rows + events.count())
        tables = {_EVENTS: events} | {
            name: report_fn() for name, report_fn in reports.items()
        }
        child = replace(model, biases=biases)
        return self._add(step, parent, parent.training_input, cache_key, child, tables)

    def _made_by(
        self, cache_key: str, parent: str | None = None
    ) -> ModelVersion | None:
        """Find a matching version, skipping corrupted ones so that a rerun rebuilds the model."""
        matches = (
            v for v in self.versions() if (v.recipe, v.parent) == (cache_key, parent)
        )
        return next(filter(self._is_intact, matches), None)

    def _is_intact(self, version: ModelVersion) -> bool:
        return version.seal is None or version.seal == seal(
            self.spark, self.path(version.name)
        )

    def _add(
        self,
        step: str,
        parent: ModelVersion | None,
        training_input: str | None,
        cache_key: str,
        model: FactorModel,
        tables: Mapping[str, DataFrame],
    ) -> ModelVersion:
        existing_versions = self.versions()
        n_step_versions = sum(version.step == step for version in existing_versions)
        version = ModelVersion(
            number=len(existing_versions) + 1,
            name=f"{step}-{n_step_versions + 1}" if n_step_versions else step,
            step=step,
            parent=parent.name if parent else None,
            training_input=training_input,
            recipe=cache_key,
            n_added=model.biases.n_rows - (parent.n_rows if parent else 0),
            n_rows=model.biases.n_rows,
        )
        if any(other.name == version.name for other in existing_versions):
            raise FileExistsError(f"another step has made the version {version.name}")
        path = self.path(version.name)
        run_in_parallel(
            self.spark, lambda: model.save(path), lambda: write_tables(path, **tables)
        )
        record = replace(version, seal=seal(self.spark, path))
        write_text_atomically(
            self.spark, f"{path}/{_RECORD_FILE}", json.dumps(asdict(record), indent=2)
        )
        return record

    def _record(self, path: str) -> ModelVersion:
        return ModelVersion(**json.loads(read_text(self.spark, path)))
