"""Matching and recommendations for an unbounded number of listener-defined themes."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyrictide.defaults import TOP_K
from lyrictide.functions.text import tokenize_message
from lyrictide.operators import kernels
from lyrictide.operators.blocks import map_block_pairs
from lyrictide.operators.index import Index
from lyrictide.operators.joins import salted_join
from lyrictide.operators.messages import extract_messages, iter_spans_newest_first
from lyrictide.operators.ranking import latest_per_key
from lyrictide.operators.scoring import find_top_tracks
from lyrictide.operators.terms import count_terms
from lyrictide.operators.vectors import pack_vectors
from lyrictide.operators.vocabulary import Vocabulary
from lyrictide.runtime import broadcast_if_small, checkpointed

# Memory footprint of a typical-length word in the Aho-Corasick automaton.
AUTOMATON_BYTES_PER_WORD = 256

# Words typed by a listener match as substrings; expansion words match only as whole tokens.
PATTERN_COLUMNS = ["word", "is_typed"]


def count_listeners_by_word(listeners: DataFrame) -> DataFrame:
    """Return each theme ``word``, exactly as typed, with the ``n_listeners`` who chose it."""
    themed_listeners = listeners.filter(F.col("theme_word") != "")
    return themed_listeners.groupBy(F.col("theme_word").alias("word")).agg(
        F.count("*").alias("n_listeners")
    )


def match_words(
    messages: DataFrame, words: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each message's ``columns`` once per ``word`` that is a substring of its raw text.

    ``words`` must be materialized, distinct and non-empty. Each text is scanned once per block of
    words (Aho and Corasick 1975), so the cost is nearly independent of the number of words.
    """
    texts = messages.select(*dict.fromkeys(["seq", "text", *columns]))
    schema = texts.select(*columns, F.lit("").alias("word")).schema
    kernel = partial(kernels.find_words, columns=columns)
    return map_block_pairs(
        words.select("word"), texts, kernel, schema, AUTOMATON_BYTES_PER_WORD
    )


def with_patterns(word_lists: DataFrame) -> DataFrame:
    """Add the ``is_typed`` flag, which is true where ``word`` equals its ``theme_word``."""
    return word_lists.withColumn("is_typed", F.col("word") == F.col("theme_word"))


def match_word_lists(
    messages: DataFrame, word_lists: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each message's ``columns`` once per matching pattern, with its ``PATTERN_COLUMNS``."""
    patterns = checkpointed(word_lists.select(*PATTERN_COLUMNS).distinct())
    substring_matches = match_words(messages, patterns.filter("is_typed"), columns)
    tokens = F.explode(F.array_distinct(tokenize_message("text"))).alias("word")
    expansion_words = broadcast_if_small(patterns.filter(~F.col("is_typed")))
    token_matches = messages.select(*columns, tokens).join(expansion_words, "word")
    return substring_matches.withColumn("is_typed", F.lit(True)).unionByName(
        token_matches
    )


def compute_word_coverage(messages: DataFrame, listeners: DataFrame) -> DataFrame:
    """Return each theme word's matching message and batch counts, and its latest matching batch."""
    words = checkpointed(count_listeners_by_word(listeners))
    match_stats = (
        match_words(messages, words, ["batch_id"])
        .groupBy("word")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_distinct("batch_id").alias("n_batches"),
            F.max("batch_id").alias("last_batch_id"),
        )
    )
    coverage = words.join(match_stats, "word", "left").fillna(
        0, ["n_messages", "n_batches"]
    )
    return coverage.withColumnRenamed("word", "theme_word")


def get_latest_word_vectors(
    records: DataFrame,
    words: DataFrame,
    vocabulary: Vocabulary,
    match: Callable = match_words,
) -> DataFrame:
    """Return each ``word`` with its vector from the latest batch where its matches contain terms.

    The feed is scanned newest first and resolved words are removed from the search. Common words,
    which produce nearly all matches, are therefore never matched against older batches.
    """
    span_vectors = []
    for span in iter_spans_newest_first(records):
        words = checkpointed(words)
        if span_vectors and words.isEmpty():
            break
        matches = match(extract_messages(span), words, ["batch_id", "text"])
        counts = count_terms(matches, ["word", "batch_id"], vocabulary)
        vectors = latest_per_key(
            pack_vectors(counts, ["word", "batch_id"]), ["word"], "batch_id"
        )
        span_vectors.append(checkpointed(vectors))
        words = words.join(span_vectors[-1], "word", "left_anti")
    return reduce(DataFrame.union, span_vectors)


def recommend_for_custom_themes(
    records: DataFrame, listeners: DataFrame, index: Index, k: int = TOP_K
) -> DataFrame:
    """Return each listener's top tracks for the latest batch where their word's matches have terms.

    Each word is scored once, regardless of how many listeners chose it.
    """
    vectors = get_latest_word_vectors(
        records, count_listeners_by_word(listeners), index.vocabulary
    )
    return _recommend_by_theme(
        vectors.withColumnRenamed("word", "theme_word"), listeners, index, k
    )


def recommend_for_expanded_themes(
    records: DataFrame,
    listeners: DataFrame,
    word_lists: DataFrame,
    index: Index,
    k: int = TOP_K,
) -> DataFrame:
    """Return each listener's top tracks for the expanded word list of their ``theme_word``.

    ``word_lists`` must be materialized and list the ``word`` values for each theme word. Uses the
    latest batch whose matches contain terms. A message counts once even if several words match it.
    """

    def match_any(
        messages: DataFrame, themes: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        patterns = with_patterns(word_lists).join(
            themes.toDF("theme_word"), "theme_word"
        )
        patterns = checkpointed(patterns.select("theme_word", *PATTERN_COLUMNS))
        return (
            match_word_lists(messages, patterns, ["seq", *columns])
            .join(broadcast_if_small(patterns), PATTERN_COLUMNS)
            .select(F.col("theme_word").alias("word"), "seq", *columns)
            .dropDuplicates(["word", "seq"])
        )

    themes = word_lists.select(F.col("theme_word").alias("word")).distinct()
    vectors = get_latest_word_vectors(records, themes, index.vocabulary, match_any)
    return _recommend_by_theme(
        vectors.withColumnRenamed("word", "theme_word"), listeners, index, k
    )


def join_listeners(tracks: DataFrame, listeners: DataFrame) -> DataFrame:
    """Join the tracks of each ``theme_word`` to every listener who chose it."""
    listener_themes = listeners.select("user_id", "theme_word")
    return salted_join(
        listener_themes, tracks, "theme_word", spread_by="user_id"
    ).select("user_id", "track_id", "theme_word", "batch_id", "rank", "score")


def _recommend_by_theme(
    vectors: DataFrame, listeners: DataFrame, index: Index, k: int
) -> DataFrame:
    tracks = find_top_tracks(vectors, ["theme_word", "batch_id"], index.tracks, k)
    return join_listeners(tracks, listeners)
