"""Term counts and the sparse vectors built from them.

A vector is one row with the parallel arrays ``term_ids`` (ascending) and ``weights``, plus its
``norm``. Counts have one row per key and term, so the vocabulary size limits the rows per key. This
bounds every window partition and collected list in this module, regardless of a key's text volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lyrictide.functions.evaluation import evaluate_once
from lyrictide.functions.weights import augmented_tf, compute_idf, l2_norm

VECTOR_COLUMNS = ["term_ids", "weights", "norm"]
# Sums at or below this tolerance are treated as zero.
EPSILON = 1e-9


def with_weights(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the per-key ``max_tf`` and the augmented TF ``weight`` (without IDF) to each count."""
    return counts.withColumn(
        "max_tf", F.max("tf").over(Window.partitionBy(*keys))
    ).withColumn("weight", augmented_tf(F.col("tf"), F.col("max_tf")))


def pack_vectors(
    counts: DataFrame, keys: Sequence[str], idf_column: str | None = None
) -> DataFrame:
    """Build one vector per key, scaled by ``idf_column`` if given, with raw counts as ``tfs``.

    Zero-norm vectors have no direction and are dropped.
    """
    entry = F.struct(
        "term_id", "tf", (F.col(idf_column) if idf_column else F.lit(1.0)).alias("idf")
    )
    weights = F.transform(
        "entries", lambda e: augmented_tf(e["tf"], F.col("max_tf")) * e["idf"]
    )
    return (
        counts.groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(entry)).alias("entries"),
            F.max("tf").alias("max_tf"),
        )
        .select(
            *keys,
            F.col("entries.term_id").alias("term_ids"),
            F.col("entries.tf").alias("tfs"),
            evaluate_once(weights).alias("weights"),
        )
        .withColumn("norm", l2_norm("weights"))
        .filter(F.array_max("weights") > 0)
    )


def explode_entries(
    values_column: str = "weights", output_column: str = "weight"
) -> Column:
    """Explode a vector into rows of ``term_id`` and the matching element of ``values_column``."""
    return F.inline(F.arrays_zip("term_ids", values_column)).alias(
        "term_id", output_column
    )


def explode_normalised_entries(
    vectors: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Explode vectors into rows of ``term_id`` and its L2-normalised weight."""
    normalised_weight = (F.col("weight") / F.col("norm")).alias(output_column)
    return vectors.select(*keys, "norm", explode_entries()).select(
        *keys, "term_id", normalised_weight
    )


def vector_fingerprint() -> Column:
    """Return a 128-bit hash that is identical for tracks with equal vectors."""
    return F.concat_ws(
        ":", F.xxhash64("term_ids", "weights"), F.xxhash64("weights", "term_ids")
    )


def compute_document_frequencies(counts: DataFrame, key: str) -> DataFrame:
    """Return each term's document frequency ``df`` and ``idf`` over the ``n_texts`` distinct keys."""
    return (
        counts.groupBy("term_id")
        .agg(F.count("*").alias("df"))
        .withColumn("n_texts", counts.agg(F.count_distinct(key)).scalar())
        .withColumn("idf", compute_idf(F.col("n_texts"), F.col("df")))
    )


def compute_mean_vectors(vectors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's ``size`` and the mean of its L2-normalised vectors."""
    return combine_means(to_singleton_means(vectors, keys), keys)


def to_singleton_means(
    vectors: DataFrame, keys: Sequence[str], size: int = 1
) -> DataFrame:
    """Convert each vector to a normalised single-member mean; a ``size`` of -1 marks a removal."""
    normalised_weights = F.transform("weights", lambda weight: weight / F.col("norm"))
    return vectors.select(
        *keys,
        F.lit(size).cast("bigint").alias("size"),
        "term_ids",
        normalised_weights.alias("weights"),
    )


def combine_means(means: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's partial means, weighted by size. Groups with no members left are dropped."""
    exploded = means.select(
        *keys, "size", F.col("term_ids")[0].alias("first_term"), explode_entries()
    )
    totals = exploded.groupBy(*keys, "term_id").agg(
        F.sum(F.col("size") * F.col("weight")).alias("total"),
        F.sum(F.when(F.col("term_id") == F.col("first_term"), F.col("size"))).alias(
            "size"
        ),
    )
    # Subtracting a vector can leave floating-point error instead of an exact zero.
    entry = F.when(F.col("total") > EPSILON, F.struct("term_id", "total"))
    return (
        totals.groupBy(*keys)
        .agg(
            F.sum("size").alias("size"),
            F.sort_array(F.collect_list(entry)).alias("entries"),
        )
        .filter(F.col("size") > 0)
        .select(
            *keys,
            "size",
            F.col("entries.term_id").alias("term_ids"),
            F.transform("entries", lambda e: e["total"] / F.col("size")).alias(
                "weights"
            ),
        )
        .withColumn("norm", l2_norm("weights"))
    )
