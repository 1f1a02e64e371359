"""Run each corpus operator with its production parameters on a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lyrictide.llm import byte_bpe
from lyrictide.llm.documents import text_or_empty
from lyrictide.llm.license_templates import BASE_PHRASES
from lyrictide.llm.licenses import scan_licenses
from lyrictide.llm.line_dedup import dedup_lines
from lyrictide.llm.mixing import mix_sources
from lyrictide.llm.near_dedup import NearDedupConfig, group_near_duplicates
from lyrictide.llm.quality import evaluate_quality
from lyrictide.llm.repeats import remove_repeats
from lyrictide.llm.token_counts import count_tokens, sentencepiece_vocabulary
from lyrictide.llm.topics import classify_topic
from lyrictide.llm.toxicity import fit_toxicity, score_toxicity

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_PIECES_FILE = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.3

# Downweight large sources and languages in favour of small ones, while preserving topic shares.
MIXING_TARGETS = {"topic": 1.0, "lang": 0.7, "source": 0.5}
MIXING_TOKEN_SHARE = 0.6


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each text with the indices and count of its removed lines."""
    deduped = dedup_lines(read_table(spark, data_dir))
    n_removed = F.size("removed_lines").cast("bigint").alias("n_removed")
    return deduped.select("doc_id", "text", "removed_lines", n_removed)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels for model evaluation."""
    docs = read_table(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "cues",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    ranks = load_byte_ranks(tokenizer_dir)
    decoded = byte_bpe.decode(
        byte_bpe.encode(read_table(spark, data_dir), ranks), ranks
    )
    ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return removal counts and a digest of each remainder."""
    n_bytes = F.octet_length(text_or_empty()).cast("bigint")
    return remove_repeats(read_table(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, both from ``BASE_PHRASES`` and from all templates."""
    base_names = [template.name for template in BASE_PHRASES]
    base_matches = F.filter("matches", lambda match: match["template"].isin(base_names))

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stratum, sampling probability and ``kept`` flag in the mixture."""
    mixed = balanced_mixture(read_table(spark, data_dir))
    return mixed.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "kept"
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words, greedily matched subword tokens and out-of-vocabulary words."""
    vocabulary = sentencepiece_vocabulary(
        _tokenizer_path(WORD_PIECES_FILE, tokenizer_dir)
    )
    token_counts = count_tokens(read_table(spark, data_dir), vocabulary)
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using four-word shingles."""
    clustered_docs = group_near_duplicates(
        read_table(spark, data_dir), NearDedupConfig(shingle_words=4)
    )
    return clustered_docs.select("doc_id", "n_shingles", "component_id", "kept")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate removal counts and pass/fail flags."""
    return evaluate_quality(
        read_table(spark, data_dir).select("doc_id", "text", "source")
    ).drop("text", "source")


def balanced_mixture(docs: DataFrame) -> DataFrame:
    """Apply the production mixing targets, inferring a missing ``topic`` column from keywords."""
    if "topic" not in docs.columns:
        docs = docs.withColumn("topic", classify_topic(F.col("text")))
    return mix_sources(docs, MIXING_TARGETS, MIXING_TOKEN_SHARE)


def load_byte_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the production byte-level BPE ranks, by default from ``$TOKENIZER_DIR``."""
    return byte_bpe.read_ranks(_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir))


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
