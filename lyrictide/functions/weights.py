"""Term weighting formulas (Manning, Raghavan and Schütze 2008, chapter 6)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lyrictide.defaults import SCORE_DECIMALS, TF_FLOOR


def augmented_tf(tf: Column, max_tf: Column) -> Column:
    """Return the augmented TF, normalized by the document's maximum TF to avoid length bias."""
    return TF_FLOOR + (1 - TF_FLOOR) * (tf / max_tf)


def compute_idf(n_docs: Column, doc_freq: Column) -> Column:
    """Return the inverse document frequency ``ln(n_docs / doc_freq)``; null if ``doc_freq`` is 0."""
    return F.ln(F.try_divide(n_docs, doc_freq))


def compute_smoothed_idf(n_blocks: Column, block_freq: Column) -> Column:
    """Return the smoothed message-side IDF, which is never null or negative."""
    return F.ln(1 + n_blocks / (1 + block_freq))


def l2_norm(weights: Column | str) -> Column:
    """Return the L2 norm of an array; equal arrays produce bit-identical results."""
    return F.sqrt(
        F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight * weight)
    )


def quantize_score(score: Column | str) -> Column:
    """Convert a score to a fixed-point integer with ``SCORE_DECIMALS`` decimals for comparison.

    This gives the same ordering as ``round``, which is many times slower as it builds a decimal.
    """
    score = F.col(score) if isinstance(score, str) else score
    return F.floor(score * 10.0**SCORE_DECIMALS + 0.5)
