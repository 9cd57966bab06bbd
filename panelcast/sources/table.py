"""Versioned storage with atomic overwrites and upserts.

Spark writes each change to a new ``version=...`` folder, then a JSON commit file in ``_commits``
lists the folders that make up the current state. If a job fails before committing, the previous
version remains current. Only one job may write to a path at a time. This module never deletes data:
``superseded_folders`` lists what a retention policy may remove once no reader needs it.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import coalesce, col, lead, lit, struct
from pyspark.sql.types import StructType

from panelcast.functions.clock import epoch_day
from panelcast.sources import filesystem
from panelcast.sources.buckets import (
    BucketSpec,
    compute_num_buckets,
    allow_subset_bucket_joins,
)

MAX_CHANGE_SETS = 16
MAX_CHANGED_FRACTION = 0.25


class VersionedFolder:
    """A folder whose content is replaced atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        return self._last_commit() is not None

    def current_folder(self) -> str:
        """Return the path of the latest full snapshot."""
        return f"{self.path}/{self._state()['snapshot']}"

    def properties(self) -> dict[str, Any]:
        """Return the metadata stored with the current version, such as feature names or a run report."""
        return self._state()["properties"]

    def property(self, name: str, default: Any = None) -> Any:
        """Return a property, or ``default`` if the property or the folder does not exist."""
        return self.properties().get(name, default) if self.exists() else default

    def annotate(self, **properties: Any) -> None:
        """Add or update properties without changing the data."""
        state = self._state()
        self._commit({**state, "properties": {**state["properties"], **properties}})

    def publish(self, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` to populate a new version folder, then commit it as the current snapshot."""
        self._commit(
            {"snapshot": self._new_version(write_fn), "changes": [], "properties": {}}
        )

    def superseded_folders(self) -> list[str]:
        """List the version folders of superseded or uncommitted writes."""
        state = self._state()
        active_versions = {state["snapshot"], *state["changes"]}
        names = filesystem.list_child_names(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("version=") and name not in active_versions
        ]

    def _last_commit(self) -> str | None:
        return filesystem.find_last_glob_match(
            self.spark, f"{self.path}/_commits/*.json"
        )

    def _state(self) -> dict[str, Any]:
        commit_path = self._last_commit()
        if commit_path is None:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}")
        return filesystem.read_json(self.spark, commit_path)

    def _next_number(self) -> str:
        commit_path = self._last_commit()
        last_number = (
            int(commit_path.rpartition("/")[2].removesuffix(".json"))
            if commit_path
            else 0
        )
        return f"{last_number + 1:010d}"

    def _new_version(self, write_fn: Callable[[str], None]) -> str:
        version = f"version={self._next_number()}_{uuid.uuid4().hex[:8]}"
        write_fn(f"{self.path}/{version}")
        return version

    def _commit(self, state: dict[str, Any]) -> None:
        filesystem.create_json(
            self.spark, f"{self.path}/_commits/{self._next_number()}.json", state
        )


class Table(VersionedFolder):
    """A Parquet table that supports overwrites, upserts by a non-null ``key``, and appends if it has no key.

    Upserts are merge-on-read: only changed rows are written, and ``read`` returns the latest row per key.
    With ``buckets``, whose columns must be part of the key, all writes share the same bucketing. Changes are
    then co-located with existing rows, so neither a merge nor a read shuffles the table.

    ``day_of`` names a timestamp column, also part of the key. Files are sorted by its day, so Parquet
    statistics enable data skipping when reading specific ``days``. ``compression`` overrides the session's codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
        day_of: str | None = None,
        max_change_sets: int | None = None,
        compression: str | None = None,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.sort_by = list(sort_by)
        self.partition_by = list(partition_by)
        self.buckets = buckets
        self.day_of = day_of
        self.max_change_sets = max_change_sets
        self.compression = compression

    def read(
        self, key_filter: DataFrame | None = None, days: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current version of the table; later writes do not affect the returned DataFrame.

        ``key_filter`` restricts the result with a semi join and must hold a subset of the key columns that includes
        all bucket columns. If the table has ``day_of``, ``days`` restricts the result to those ``epoch_day`` values.
        """
        state = self._state()
        rows = self._scan(state, [state["snapshot"], *state["changes"]])
        if days is not None and state.get("day_of"):
            rows = rows.where(f"_day IN ({', '.join(map(str, days)) or 'NULL'})")
        if key_filter is not None:
            rows = rows.join(
                _align_to_buckets(key_filter.distinct(), state),
                key_filter.columns,
                "semi",
            )
        if state["key"] and state["changes"]:
            rows = _newest(rows, state["key"]).where("_deleted IS NOT TRUE")
        return rows.selectExpr(
            *(f"`{field['name']}`" for field in state["schema"]["fields"])
        )

    def aligned(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` to match the table's bucketing, so a join does not shuffle the table."""
        return _align_to_buckets(
            rows, self._state() if self.exists() else self._layout()
        )

    def with_stored(
        self, rows: DataFrame, days: Collection[int] | None = None
    ) -> DataFrame:
        """Add a ``stored`` struct to rows about to be upserted: the existing row with the same key, or null.

        ``days`` must include every day present in ``rows``.
        """
        if not self.exists():
            return self.aligned(rows).withColumn("stored", lit(None).cast(rows.schema))
        existing_rows = self.read(days=days).select(
            *self.key, struct("*").alias("stored")
        )
        return self.aligned(rows).join(existing_rows.hint("merge"), self.key, "left")

    def replace(
        self, rows: DataFrame, *profile: Column, **properties: Any
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back.

        The named aggregates in ``profile`` are observed during the write and saved as the ``profile`` property.
        """
        self._store(rows, self._layout(), properties, profile)
        return self.read()

    def was_built_from(self, fingerprint: str) -> bool:
        """Return whether the table was fully built by a run with this fingerprint of inputs and settings."""
        return self.property("built_from") == fingerprint

    def build_once(
        self, fingerprint: str, build_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Overwrite the table with ``build_fn()``, unless it was already built with the same fingerprint."""
        if self.was_built_from(fingerprint):
            return self.read()
        return self.replace(build_fn(), built_from=fingerprint)

    def upsert(
        self,
        rows: DataFrame,
        delete_where: Column | None = None,
        profile: Sequence[Column] = (),
        **properties: Any,
    ) -> None:
        """Upsert ``rows``, which must be unique by key; rows matching ``delete_where`` delete their key.

        ``properties`` are committed atomically with the data, so they can track merge progress. The same goes for
        ``profile``, whose aggregates can use any column of ``rows``; if it is empty, the stale profile is dropped.
        """
        if not self.key:
            raise ValueError(f"The table at {self.path} needs a key to take upserts")
        is_deleted = (
            lit(False) if delete_where is None else coalesce(delete_where, lit(False))
        )
        if self.exists():
            self._add(rows.withColumn("_deleted", is_deleted), properties, profile)
        else:
            self._store(rows.where(~is_deleted), self._layout(), properties, profile)

    def append(self, rows: DataFrame, **properties: Any) -> None:
        """Append ``rows`` and update ``properties`` in a single commit."""
        if self.key:
            raise ValueError(f"The table at {self.path} has a key, so it takes upserts")
        if self.exists():
            self._add(rows.withColumn("_deleted", lit(False)), properties)
        else:
            self._store(rows, self._layout(), properties)

    def _layout(self) -> dict[str, Any]:
        return {
            "key": self.key,
            "buckets": self.buckets and asdict(self.buckets),
            "day_of": self.day_of,
        }

    def _store(
        self,
        rows: DataFrame,
        layout: dict[str, Any],
        properties: dict[str, Any],
        profile: Sequence[Column] = (),
    ) -> None:
        state = {
            **layout,
            "changes": [],
            "schema": rows.schema.toNullable().jsonValue(),
            "properties": properties,
        }
        rows = _align_to_buckets(rows, state)
        observation = Observation()
        # Observe in the job's final stage, the only one where Spark counts a retried task exactly once.
        state["snapshot"] = self._write(
            rows.observe(observation, *profile) if profile else rows, state
        )
        if profile:
            state["properties"] = {**properties, "profile": observation.get}
        self._commit(state)

    def _add(
        self,
        changes: DataFrame,
        properties: dict[str, Any],
        profile: Sequence[Column] = (),
    ) -> None:
        state = {**self._state(), "key": self.key}
        observation = Observation()
        schema = StructType.fromJson(state["schema"]).add("_deleted", "boolean")
        if profile:
            # Do not shuffle after observe(): Spark would prune an empty shuffle and drop the metrics with it.
            aligned = (
                _align_to_buckets(changes, state)
                .observe(observation, *profile)
                .select(schema.names)
                .to(schema)
            )
        else:
            aligned = _align_to_buckets(changes.select(schema.names).to(schema), state)
        state["changes"].append(self._write(aligned, state))
        state["properties"].pop("profile", None)
        state["properties"].update(
            {**properties, "profile": observation.get} if profile else properties
        )
        self._commit(state)
        if len(state["changes"]) >= (self.max_change_sets or MAX_CHANGE_SETS):
            self._compact(state)

    def _compact(self, state: dict[str, Any]) -> None:
        """Compact recent change sets into one to keep reads fast, or all into a new snapshot once they are large.

        An older change set is skipped while it is larger than all later ones combined, to limit write amplification.
        A full rewrite also increases the bucket count if the table's size requires it.
        """
        versions = state["changes"]
        snapshot_size, *sizes = (
            filesystem.get_folder_size(self.spark, f"{self.path}/{v}")
            for v in [state["snapshot"], *versions]
        )
        if sum(sizes) > MAX_CHANGED_FRACTION * snapshot_size:
            if buckets := _get_bucket_spec(state):
                buckets = asdict(
                    replace(
                        buckets,
                        count=max(
                            buckets.count,
                            compute_num_buckets(snapshot_size + sum(sizes)),
                        ),
                    )
                )
            self._store(self.read(), {**state, "buckets": buckets}, state["properties"])
            return
        start_index = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            (len(versions) - 1) // 2,
        )
        changes = self._scan(state, versions[start_index:])
        compacted = _newest(changes, state["key"]) if state["key"] else changes
        compacted_version = self._write(
            _align_to_buckets(compacted.drop("version"), state), state
        )
        self._commit({**state, "changes": [*versions[:start_index], compacted_version]})

    def _write(self, aligned: DataFrame, state: dict[str, Any]) -> str:
        """Write a new version folder and return its name."""
        buckets = _get_bucket_spec(state)
        sort_cols = self.sort_by or (state["key"] if buckets else [])
        if state.get("day_of"):
            # Spark does not push timestamp_ntz predicates down to Parquet, so store the day in its own column.
            aligned, sort_cols = aligned.withColumn(
                "_day", epoch_day(col(state["day_of"]))
            ), ["_day", *sort_cols]
        if buckets:
            with allow_subset_bucket_joins(aligned.sparkSession):
                return self._new_version(
                    lambda folder: buckets.write(
                        aligned, folder, sort_cols, self.compression
                    )
                )
        sorted_rows = (
            aligned.sortWithinPartitions(self.partition_by + sort_cols)
            if sort_cols
            else aligned
        )
        writer = sorted_rows.write.partitionBy(self.partition_by)
        return self._new_version(
            lambda folder: writer.parquet(folder, compression=self.compression)
        )

    def _scan(self, state: dict[str, Any], versions: list[str]) -> DataFrame:
        schema = StructType.fromJson(state["schema"]).add("_deleted", "boolean")
        if state.get("day_of"):
            schema.add("_day", "integer")
        schema.add("version", "string")
        if buckets := _get_bucket_spec(state):
            return buckets.read(self.spark, schema, self.path, versions)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{version}" for version in versions))


def _get_bucket_spec(state: dict[str, Any]) -> BucketSpec | None:
    return state.get("buckets") and BucketSpec(**state["buckets"])


def _align_to_buckets(rows: DataFrame, state: dict[str, Any]) -> DataFrame:
    buckets = _get_bucket_spec(state)
    return buckets.align(rows) if buckets else rows


def _newest(rows: DataFrame, key: list[str]) -> DataFrame:
    next_version = lead("version").over(Window.partitionBy(key).orderBy("version"))
    return (
        rows.withColumn("_later", next_version).where("_later IS NULL").drop("_later")
    )
