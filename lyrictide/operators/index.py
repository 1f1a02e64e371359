"""The track index: one weighted vector per track, and the vocabulary that maps terms to ids."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyrictide.functions.weights import augmented_tf
from lyrictide.operators.catalog import track_term_counts
from lyrictide.operators.vectors import explode_entries, pack_vectors
from lyrictide.operators.vocabulary import Vocabulary
from lyrictide.runtime import broadcast_if_small


@dataclass(frozen=True)
class Index:
    """A vocabulary with ``idf``, and tracks with ``artist``, ``title``, vector and ``tfs``."""

    vocabulary: Vocabulary
    tracks: DataFrame

    def postings(self, *term_columns: str) -> DataFrame:
        """Return one row per track and term, with its ``weight`` and the given ``term_columns``."""
        entries = self.tracks.select(
            "track_id", "artist", "title", "norm", explode_entries()
        )
        return entries.join(self.vocabulary.lookup("term_id", *term_columns), "term_id")

    def capped(self, max_tracks: int) -> "Index":
        """Keep exactly the ``max_tracks`` tracks with the lowest ids, or all if there are fewer."""
        ids = self.tracks.select("track_id")
        if ids.count() <= max_tracks:
            return self
        lowest_ids = (
            _prefilter_lowest_ids(ids, max_tracks).orderBy("track_id").limit(max_tracks)
        )
        cutoff_id = lowest_ids.agg(F.max("track_id")).first()[0]
        return replace(
            self, tracks=self.tracks.filter(F.col("track_id") <= F.lit(cutoff_id))
        )


def _prefilter_lowest_ids(
    ids: DataFrame, limit: int, sample_size: int = 200
) -> DataFrame:
    """Return a subset of roughly ``2 * limit`` ids that includes the ``limit`` lowest.

    An ordered limit merges each partition's lowest ids in a single task, which with many partitions
    receives nearly all ids. To avoid this, filter on a cutoff estimated from a sample, falling back
    to all ids if too few remain.
    """
    sample = ids.sample(sample_size / max(2 * limit, sample_size), seed=0)
    cutoff_id = (
        sample.orderBy("track_id").limit(sample_size).agg(F.max("track_id")).first()[0]
    )
    candidate_ids = ids.filter(F.col("track_id") <= F.lit(cutoff_id))
    return candidate_ids if candidate_ids.count() >= limit else ids


def build_index_rows(
    tracks: DataFrame, vocabulary: Vocabulary, metadata: DataFrame
) -> DataFrame:
    """Build index rows from parsed catalog lines, dropping tracks without metadata or weight.

    Pruned terms are dropped first, so stop word counts never affect the weights.
    """
    vectors = pack_vectors(
        track_term_counts(tracks, vocabulary, "idf"), ["track_id"], "idf"
    )
    return vectors.join(metadata, "track_id")


def upsert_tracks(
    existing: DataFrame, changed_ids: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Remove the tracks in ``changed_ids`` from ``existing`` and append ``new_rows``."""
    unchanged = existing.join(broadcast_if_small(changed_ids), "track_id", "left_anti")
    return unchanged.unionByName(new_rows)


def classify_merge_outcomes(
    before: DataFrame, after: DataFrame, changed_ids: DataFrame
) -> DataFrame:
    """Classify each track in either index as inserted, removed, replaced or kept by the merge."""
    outcome = (
        F.when(F.col("was_indexed").isNull(), "inserted")
        .when(F.col("norm").isNull(), "removed")
        .when(F.col("changed"), "replaced")
        .otherwise("kept")
    )
    return (
        after.select("track_id", F.size("term_ids").alias("n_terms"), "norm")
        .join(
            before.select("track_id", F.lit(True).alias("was_indexed")),
            "track_id",
            "full",
        )
        .join(changed_ids.withColumn("changed", F.lit(True)), "track_id", "left")
        .select("track_id", outcome.alias("outcome"), "n_terms", "norm")
    )


def compute_idf_drift(index: Index, new_idf: DataFrame) -> DataFrame:
    """Return the norms and cosine similarity of each track's current and ``new_idf`` vectors."""
    old_weight = F.col("weight")
    new_weight = augmented_tf(F.col("tf"), F.col("max_tf")) * F.col("idf")
    terms = index.tracks.withColumn("max_tf", F.array_max("tfs")).select(
        "track_id",
        F.col("norm").alias("old_norm"),
        "max_tf",
        F.inline(F.arrays_zip("term_ids", "tfs", "weights")).alias(
            "term_id", "tf", "weight"
        ),
    )
    idf_lookup = broadcast_if_small(
        new_idf.select("term_id", "idf"), index.vocabulary.width
    )
    cosine = F.col("product") / (F.col("old_norm") * F.col("new_norm"))
    return (
        terms.join(idf_lookup, "term_id")
        .groupBy("track_id", "old_norm")
        .agg(
            F.sqrt(F.sum(new_weight * new_weight)).alias("new_norm"),
            F.sum(old_weight * new_weight).alias("product"),
        )
        .withColumn(
            "similarity", F.when(F.col("new_norm") > 0, F.least(cosine, F.lit(1.0)))
        )
        .drop("product")
    )
