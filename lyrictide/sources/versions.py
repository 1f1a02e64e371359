"""Versioned tables that support reads concurrent with writes.

A write never modifies files that a reader may be using: it goes to a new numbered folder, which is
committed once Spark writes its ``_SUCCESS`` marker. Nothing is deleted; ``superseded`` lists the
folders that a retention job may remove.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lyrictide.runtime import broadcast_if_small, empty_table
from lyrictide.sources.folders import (
    exists,
    list_matching_paths,
    read_text_file,
    write_text_file,
)

SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class VersionedTable:
    """A table stored as a sequence of immutable versions."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.file_format = file_format

    def path(self, version: int) -> str:
        """Return the folder of one version."""
        return f"{self.folder}/v{version:08d}"

    def versions(self, before: int | None = None) -> list[int]:
        """Return the committed versions, oldest first."""
        markers = list_matching_paths(self.spark, self.folder, "v[0-9]*/_SUCCESS")
        committed = sorted(int(marker.split("/")[-2][1:]) for marker in markers)
        return [version for version in committed if before is None or version < before]

    def is_complete(self, version: int) -> bool:
        """Return whether a version has been committed."""
        return exists(self.spark, f"{self.path(version)}/_SUCCESS")

    def newest(self, before: int | None = None) -> list[int]:
        """Return the latest version, below ``before`` if given, as a list of at most one item.

        Each write first updates a version hint file. All versions are listed only if the hint
        doesn't resolve to a committed version, such as during a write or after a crash.
        """
        version_hint = self._highest_begun()
        if version_hint is not None:
            candidate = (
                version_hint if before is None else min(version_hint, before - 1)
            )
            if self.is_complete(candidate):
                return [candidate]
        return self.versions(before)[-1:]

    def newest_version(self) -> int:
        """Return the latest version, or raise ``FileNotFoundError`` if there is none."""
        latest = self.newest()
        if not latest:
            raise FileNotFoundError(f"Nothing is stored in {self.folder}.")
        return latest[0]

    def next_version(self) -> int:
        """Return the version number for the next write."""
        return max(self.newest(), default=-1) + 1

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Return the union of the given versions."""
        if not versions:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        return reader.load([self.path(version) for version in versions])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, below ``before`` if given; empty if there is none."""
        return self.read_versions(self.newest(before))

    def load(self) -> DataFrame:
        """Read the latest version, or raise ``FileNotFoundError`` if there is none."""
        return self.read_versions([self.newest_version()])

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` as a version, by default the next one, and return the stored rows.

        A stream passes its micro-batch id. If that version is already committed, the micro-batch
        is a replay and the stored rows are kept; it is still evaluated to update streaming state.
        """
        version = self.next_version() if version is None else version
        df = df.select(*self.schema.names)
        if self.is_complete(version):
            df.write.format("noop").mode("append").save()
        else:
            version_hint = max(
                version, self._highest_begun() or max(self.newest(), default=0)
            )
            write_text_file(self.spark, f"{self.folder}/_highest", str(version_hint))
            writer = df.write.format(self.file_format).option(
                SUCCESS_MARKER_CONF, "true"
            )
            writer.mode("overwrite").partitionBy(*partition_by).save(self.path(version))
        return self.read_versions([version])

    def superseded(self) -> list[str]:
        """Return the folders of old versions that new readers don't need."""
        return [self.path(version) for version in self.versions()[:-1]]

    def _highest_begun(self) -> int | None:
        version_hint = read_text_file(self.spark, f"{self.folder}/_highest")
        return int(version_hint) if version_hint else None


class UpsertTable:
    """A merge-on-read table for streaming upserts that avoids a full rewrite per micro-batch.

    Each micro-batch is stored as a delta. ``combine`` reduces the rows of a key to one, and must
    be associative and commutative. Readers apply it to the base table and all later deltas, and
    every ``fold_every`` deltas are compacted into a new base.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        fold_every: int = 32,
    ):
        self.base = VersionedTable(spark, f"{folder}/base", schema)
        self.changes = VersionedTable(spark, f"{folder}/changes", schema)
        self.combine = combine
        self.fold_every = fold_every

    def merge(self, df: DataFrame, epoch: int) -> DataFrame:
        """Upsert one micro-batch and return its rows combined by key. Replays are idempotent."""
        delta = self.changes.write(self.combine(df), epoch)
        _, delta_versions = self._parts(before=epoch + 1)
        if len(delta_versions) >= self.fold_every:
            self.base.write(self.read(before=epoch + 1), epoch)
        return delta

    def read(self, before: int | None = None) -> DataFrame:
        """Return one row per key, as of now or as of the start of micro-batch ``before``."""
        return self.combine(self._uncombined(before))

    def look_up(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows matching ``keys``. For a small key set, no other rows are shuffled."""
        matched = self._uncombined(before).join(
            broadcast_if_small(keys), keys.columns, "left_semi"
        )
        return self.combine(matched)

    def read_dealt(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return one row per key, after ``transform`` has filtered and partitioned rows by key."""
        return self.combine(transform(self._uncombined(None)))

    def superseded(self) -> list[str]:
        """Return the folders that neither a new reader nor a replayed micro-batch needs."""
        latest_epoch = max(self.changes.versions(), default=0)
        *old_bases, retained_base = self.base.versions(before=latest_epoch) or [-1]
        compacted_deltas = self.changes.versions(before=retained_base + 1)
        return [
            *map(self.base.path, old_bases),
            *map(self.changes.path, compacted_deltas),
        ]

    def _uncombined(self, before: int | None) -> DataFrame:
        base, deltas = self._parts(before)
        return self.base.read_versions(base).unionByName(
            self.changes.read_versions(deltas)
        )

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        base = self.base.newest(before)
        latest_delta = self.changes.newest(before)
        uncompacted = range(
            max(base, default=-1) + 1, max(latest_delta, default=-1) + 1
        )
        return base, [epoch for epoch in uncompacted if self.changes.is_complete(epoch)]
