"""Storage layout and schemas of job outputs, shared by their writers and readers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyrictide.operators.index import Index, upsert_tracks
from lyrictide.operators.vocabulary import Vocabulary
from lyrictide.runtime import empty_table, is_broadcastable, shuffle_partitions
from lyrictide.sources.folders import exists
from lyrictide.sources.versions import VersionedTable

VECTOR_SCHEMA = "term_ids array<int>, weights array<double>, norm double"
TRACK_SCHEMA = (
    f"track_id string, artist string, title string, tfs array<bigint>, {VECTOR_SCHEMA}"
)
HEADER_SCHEMA = "term_id int, source_term_id int, term string, display string, pruned_as string, idf double"
SUBGROUP_SCHEMA = "lang string, genre string"
CENTRE_SCHEMA = f"{SUBGROUP_SCHEMA}, cluster_id string, size bigint, {VECTOR_SCHEMA}"
MEMBER_SCHEMA = (
    f"track_id string, {SUBGROUP_SCHEMA}, cluster_id string, {VECTOR_SCHEMA}"
)
RESULT_SCHEMA = (
    "theme string, kind string, entry string, rank int, label string, artist string, "
    "score double, batch_id bigint"
)
RESULT_COLUMNS = [
    "batch_id",
    "theme",
    "kind",
    "entry",
    "rank",
    "label",
    "artist",
    "score",
]
MAX_PATCH_SHARE = 0.1


def text_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return a versioned table of plain text files, with each line in the ``value`` column."""
    return VersionedTable(spark, folder, "value string", "text")


class IndexStore:
    """Versioned storage for an index.

    Each version of ``tracks`` is written after the matching version of ``vocabulary``, so a loaded
    index is always consistent and stays valid while the next one is built. Incremental changes are
    stored as a separate patch until they are large enough to compact into a new version.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.vocabulary = self._table("vocabulary", HEADER_SCHEMA)
        self.tracks = self._table("tracks", TRACK_SCHEMA)
        self.subgroups = self._table(
            "subgroups", f"{TRACK_SCHEMA}, {SUBGROUP_SCHEMA}, part string"
        )
        self.centres = self._table("centres", CENTRE_SCHEMA)
        self.members = self._table("members", MEMBER_SCHEMA)
        self.derived_exclusions = text_table(spark, f"{folder}/derived_exclusions")
        self.derived_idf = text_table(spark, f"{folder}/derived_idf")

    def load(self, max_tracks: int | None = None) -> Index:
        """Return the latest complete index, limited to the ``max_tracks`` lowest ids if given."""
        version = self.tracks.newest_version()
        vocabulary = Vocabulary.of(self.vocabulary.read_versions([version]))
        index = Index(vocabulary, self._patched(version))
        return index if max_tracks is None else index.capped(max_tracks)

    def load_tracks(self) -> DataFrame:
        """Return only the tracks of the latest complete index."""
        return self._patched(self.tracks.newest_version())

    def upsert(self, changed_ids: DataFrame, new_tracks: DataFrame) -> DataFrame:
        """Replace the tracks in ``changed_ids`` with ``new_tracks`` and return all tracks.

        Only the patch is written, unless it exceeds ``MAX_PATCH_SHARE`` of the index.
        """
        version = self.tracks.newest_version()
        patches = self._patches(version)
        # A deleted track stays in the patch as a tombstone: a row with a null vector.
        changes = changed_ids.join(new_tracks, "track_id", "left")
        patch = patches.write(upsert_tracks(patches.read(), changed_ids, changes))
        tracks = self._patched(version)
        if (
            patch.count()
            <= MAX_PATCH_SHARE * self.tracks.read_versions([version]).count()
        ):
            return tracks
        return self.save(
            self.vocabulary.read_versions([version]), lambda _: tracks
        ).tracks

    def save(
        self, header: DataFrame, build_tracks: Callable[[Vocabulary], DataFrame]
    ) -> Index:
        """Write a new version: ``header``, then the tracks ``build_tracks`` computes from it."""
        version = self.vocabulary.next_version()
        vocabulary = Vocabulary.of(self.vocabulary.write(header, version))
        return Index(vocabulary, self.tracks.write(build_tracks(vocabulary), version))

    def classifier(self, label: str) -> VersionedTable:
        """Return the table storing the model that predicts ``label``."""
        return self._table(
            f"{label}_model", f"predicted string, size bigint, {VECTOR_SCHEMA}"
        )

    def accuracy(self, label: str) -> VersionedTable:
        """Return the table storing the ``label`` model's accuracy on the held-out tracks."""
        return self._table(
            f"{label}_accuracy", "n_test bigint, n_right bigint, accuracy double"
        )

    def _patches(self, version: int) -> VersionedTable:
        return self._table(f"patches/{version}", TRACK_SCHEMA)

    def _patched(self, version: int) -> DataFrame:
        tracks = self.tracks.read_versions([version])
        patches = self._patches(version)
        if not (latest_versions := patches.newest()):
            return tracks
        patch = patches.read_versions(latest_versions)
        return upsert_tracks(
            tracks, patch.select("track_id"), patch.dropna(subset="norm")
        )

    def _table(self, name: str, schema: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema)


class ResultStore:
    """Storage for per-batch word and track results, and for the serving table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.batches_folder = f"{folder}/batches"
        self._current = VersionedTable(spark, f"{folder}/current", RESULT_SCHEMA)

    def write_batches(
        self, results: DataFrame, covered_batches: DataFrame | None = None
    ) -> None:
        """Overwrite only the batch partitions present in ``results`` or ``covered_batches``."""
        n_partitions = shuffle_partitions(self.spark)
        is_small = is_broadcastable(results)
        if covered_batches is not None:
            # A placeholder row, skipped on read, makes Spark overwrite a batch that is now empty.
            results = results.unionByName(covered_batches, allowMissingColumns=True)
        if is_small:
            partitioned_df = results.repartition(n_partitions, "batch_id")
        else:
            # Range partitioning limits the file count but still splits a batch skewed by many ties.
            partitioned_df = results.repartitionByRange(
                n_partitions, "batch_id", "entry"
            )
        writer = partitioned_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("batch_id").parquet(self.batches_folder)

    def read_batches(self) -> DataFrame:
        """Return the results of all batches; filtering on ``batch_id`` prunes partitions."""
        if not exists(self.spark, self.batches_folder):
            return empty_table(self.spark, RESULT_SCHEMA).select(*RESULT_COLUMNS)
        results = self.spark.read.schema(RESULT_SCHEMA).parquet(self.batches_folder)
        return results.dropna(subset="kind").select(*RESULT_COLUMNS)

    def write_current(
        self, serving_df: DataFrame, last_batch_id: int, version: int
    ) -> None:
        """Write a serving table version with a ``last_batch_id`` marker row that readers skip."""
        batch_marker = self.spark.range(
            last_batch_id, last_batch_id + 1, numPartitions=1
        ).toDF("batch_id")
        self._current.write(
            serving_df.unionByName(batch_marker, allowMissingColumns=True), version
        )

    def read_current(self, before: int | None = None) -> DataFrame:
        """Return the serving table, or its latest version below ``before`` if given."""
        return self._current.read(before).dropna(subset="kind")

    def served_batch_id(self, before: int | None = None) -> int | None:
        """Return the latest batch id in the serving table, even if that batch had no results."""
        latest_versions = self._current.newest(before)
        if not latest_versions:
            return None
        return (
            self._current.read_versions(latest_versions)
            .agg(F.max("batch_id"))
            .first()[0]
        )


def statistics_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of the archive's background statistics."""
    schema = "term_id int, term string, block_freq bigint, n_blocks bigint"
    return VersionedTable(spark, f"{folder}/statistics", schema)


def profile_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of per-listener term counts."""
    schema = "user_id bigint, term string, tf bigint, own_tf bigint, weight double"
    return VersionedTable(spark, f"{folder}/profiles", schema)


def recent_profile_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of time-decayed listener term counts, which replace the undecayed ones."""
    schema = "user_id bigint, term string, recent_tf double, weight double"
    return VersionedTable(spark, f"{folder}/profiles", schema)


def load_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the term weights of the latest profiles in a folder, whether time-decayed or not."""
    schema = "user_id bigint, term string, weight double"
    return VersionedTable(spark, f"{folder}/profiles", schema).load()


def backtest_tables(
    spark: SparkSession, folder: str
) -> tuple[VersionedTable, VersionedTable]:
    """Return the tables of per-listener backtest outcomes and their means."""
    outcomes_schema = "user_id bigint, profile_percent int, n_tracks bigint, n_hits bigint, mean_match double"
    means_schema = (
        "profile_percent int, n_listeners bigint, mean_hits double, mean_match double"
    )
    return (
        VersionedTable(spark, f"{folder}/backtest", outcomes_schema),
        VersionedTable(spark, f"{folder}/backtest_means", means_schema),
    )


def personal_tracks_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of per-listener track suggestions."""
    schema = "user_id bigint, track_id string, rank int, artist string, title string, score double"
    return VersionedTable(spark, f"{folder}/personal_tracks", schema)


def quarantine_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of rejected input lines."""
    schema = "source string, line_no bigint, reason string, line_text string"
    return VersionedTable(spark, f"{folder}/quarantine", schema)
