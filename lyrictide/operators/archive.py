"""Background statistics for the message archive, computed over blocks of consecutive lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyrictide.defaults import BLOCK_LINES
from lyrictide.functions.weights import compute_smoothed_idf
from lyrictide.operators.messages import decode
from lyrictide.operators.numbering import with_row_index
from lyrictide.operators.terms import count_terms, count_tokens, with_term_ids
from lyrictide.operators.vocabulary import Vocabulary
from lyrictide.runtime import broadcast_if_small, checkpointed

# Maximum number of complete blocks per ``seq`` range, reached when ``seq`` has no gaps.
BLOCKS_PER_RANGE = 16


class ArchiveBlocks:
    """Block boundaries for an archive, computed from its ``seq`` column alone.

    ``seq`` is bucketed into equal-width ranges (the ``stretch`` column), and ``parts`` holds each
    block's bounds within each range. Lines are assigned to blocks with the range as the join key,
    so payloads are never sorted. Since ``seq`` is unique, a range's width bounds its line count.
    """

    def __init__(self, archive: DataFrame, block_lines: int = BLOCK_LINES):
        range_id = F.call_function("div", "seq", F.lit(BLOCKS_PER_RANGE * block_lines))
        self.lines = archive.select("seq", "payload", range_id.alias("stretch"))
        block_id = F.call_function("div", "row_index", F.lit(block_lines))
        self.parts = checkpointed(
            with_row_index(archive.select("seq"), "seq")
            .groupBy(range_id.alias("stretch"), block_id.alias("block_id"))
            .agg(
                F.min("seq").alias("first_seq"),
                F.max("seq").alias("last_seq"),
                F.count("*").alias("n_lines"),
            )
        )
        self.n_parts, n_lines = self.parts.agg(F.count("*"), F.sum("n_lines")).first()
        self.n_complete = (n_lines or 0) // block_lines

    def messages(self) -> DataFrame:
        """Return the ``block_id`` and decoded ``text`` of each line with non-null text."""
        joined = self.lines.join(
            broadcast_if_small(self.parts, self.n_parts), "stretch"
        )
        joined = joined.filter(
            F.col("seq").between(F.col("first_seq"), F.col("last_seq"))
        )
        return decode(joined.select("block_id", "payload")).filter(
            F.col("text").isNotNull()
        )


def block_report(
    archive: DataFrame, vocabulary: Vocabulary, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Return the range and line, message and distinct term counts of each full or partial block."""
    blocks = ArchiveBlocks(archive, block_lines)
    block_bounds = blocks.parts.groupBy("block_id").agg(
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        F.sum("n_lines").alias("n_lines"),
        (F.sum("n_lines") == block_lines).alias("complete"),
    )
    tokens = with_term_ids(
        count_tokens(blocks.messages(), ["block_id"]), vocabulary, "left"
    )
    content_counts = tokens.groupBy("block_id").agg(
        F.sum(F.when(F.col("token").isNull(), F.col("tf"))).alias("n_messages"),
        F.count_distinct("term_id").alias("n_terms"),
    )
    return block_bounds.join(content_counts, "block_id", "left").fillna(
        {"n_messages": 0, "n_terms": 0}
    )


def block_frequencies(
    archive: DataFrame, vocabulary: Vocabulary, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Return the number of complete blocks containing each term, and the total complete blocks."""
    blocks = ArchiveBlocks(archive, block_lines)
    messages = blocks.messages().filter(F.col("block_id") < blocks.n_complete)
    block_counts = (
        count_terms(messages, ["block_id"], vocabulary).groupBy("term_id").count()
    )
    return vocabulary.terms.join(block_counts, "term_id", "left").select(
        "term_id",
        "term",
        F.coalesce("count", F.lit(0)).alias("block_freq"),
        F.lit(blocks.n_complete).cast("bigint").alias("n_blocks"),
    )


def query_idf(statistics: DataFrame) -> DataFrame:
    """Return the message-side ``idf`` of each term in the output of ``block_frequencies``."""
    idf = compute_smoothed_idf(F.col("n_blocks"), F.col("block_freq"))
    return statistics.select("term_id", "term", idf.alias("idf"))


def query_factors(statistics: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the ``idf`` multiplier for each term's query weight, or 1 if no block is complete.

    The join key is the term text, so statistics remain valid when term ids are reassigned.
    """
    n_blocks = statistics.agg(F.max("n_blocks")).scalar()
    idf = compute_smoothed_idf(n_blocks, F.coalesce("block_freq", F.lit(0)))
    factors = vocabulary.terms.join(
        statistics.select("term", "block_freq"), "term", "left"
    ).select("term_id", F.when(n_blocks > 0, idf).otherwise(1.0).alias("idf"))
    return broadcast_if_small(factors, vocabulary.width)
