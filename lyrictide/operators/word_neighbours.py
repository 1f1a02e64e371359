"""Query expansion for rare theme words, using words that occur in similar contexts in the feed.

Each word has a context vector of co-occurring words, weighted by positive pointwise mutual
information (PPMI; Levy, Goldberg and Dagan 2015). Words are similar if their context vectors are.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lyrictide.functions.evaluation import evaluate_once
from lyrictide.functions.text import tokenize_message
from lyrictide.functions.weights import quantize_score
from lyrictide.operators import kernels
from lyrictide.operators.blocks import sum_by_key
from lyrictide.operators.custom_themes import (
    PATTERN_COLUMNS,
    match_word_lists,
    with_patterns,
    compute_word_coverage,
)
from lyrictide.operators.joins import salted_join
from lyrictide.operators.search import select_top_until_quota
from lyrictide.operators.vectors import (
    VECTOR_COLUMNS,
    explode_entries,
    compute_mean_vectors,
)
from lyrictide.runtime import checkpointed, estimate_task_count

# Contexts are hashed into this many dimensions, which bounds vector size regardless of feed size.
DIMENSIONS = 1 << 15
COUNTS_SCHEMA = "token string, uses bigint, term_ids array<int>, weights array<double>"
# A typical message's packed counts use about as much memory as this many narrow rows.
ROWS_PER_MESSAGE = 4

# Smoothing exponent for context frequencies, so that rare contexts don't dominate a vector.
CONTEXT_SMOOTHING = 0.75

# Rare words have noisy context vectors; at this many occurrences, similarity is shrunk by half.
SHRINKAGE_PRIOR_USES = 20

# Related words co-occur in messages, so their total occurrences must exceed the target message count.
USES_PER_MESSAGE = 3


def build_context_vectors(messages: DataFrame, reach: int = 3) -> DataFrame:
    """Return each ``token`` with its count as ``uses`` and a PPMI vector of tokens within ``reach``."""
    hash_buckets = F.transform(
        "tokens", lambda token: F.pmod(F.hash(token), F.lit(DIMENSIONS))
    )
    partial_counts = (
        messages.select(evaluate_once(tokenize_message("text")).alias("tokens"))
        .filter(F.size("tokens") > 0)
        .withColumn("dimensions", hash_buckets)
        .mapInArrow(partial(kernels.count_contexts, reach=reach), COUNTS_SCHEMA)
    )
    n_tasks = estimate_task_count(
        messages.sparkSession, ROWS_PER_MESSAGE * messages.count()
    )
    cooccurrences = checkpointed(
        sum_by_key(partial_counts, "token", {"uses": "sum"}, n_tasks)
    )

    context_totals = (
        cooccurrences.select(explode_entries())
        .groupBy("term_id")
        .agg(F.sum("weight"))
        .toArrow()
    )
    smoothed_counts = np.zeros(DIMENSIONS)
    smoothed_counts[context_totals[0].to_numpy()] = (
        context_totals[1].to_numpy() ** CONTEXT_SMOOTHING
    )
    apply_ppmi = partial(
        kernels.weigh_contexts, expected=smoothed_counts / (smoothed_counts.sum() or 1)
    )
    return cooccurrences.mapInArrow(apply_ppmi, f"{COUNTS_SCHEMA}, norm double").filter(
        F.size("term_ids") > 0
    )


def find_related_words(
    messages: DataFrame, theme_words: DataFrame, n_uses: int
) -> DataFrame:
    """Return the tokens most similar to each stored ``theme_word``, until their counts total ``n_uses``.

    A phrase is represented by the mean of its token vectors. Every token in the feed is a candidate,
    and ``similarity`` is its cosine similarity, shrunk for rare tokens. If a theme word differs from
    its normalised token, that token is ranked first.
    """
    vectors = checkpointed(build_context_vectors(messages))
    tokenized = theme_words.select(
        "theme_word", tokenize_message("theme_word").alias("tokens")
    )
    theme_tokens = tokenized.withColumn("token", F.explode("tokens")).join(
        vectors, "token"
    )
    queries = checkpointed(
        compute_mean_vectors(theme_tokens, ["theme_word"]).select(
            "theme_word", *VECTOR_COLUMNS
        )
    )
    shrinkage = F.col("uses") / (F.col("uses") + SHRINKAGE_PRIOR_USES)
    candidates = vectors.withColumns(
        {"norm": F.col("norm") / shrinkage, "size": F.col("uses")}
    )
    neighbours = select_top_until_quota(
        queries, ["theme_word"], candidates, "token", 1, n_uses, kernels.Postings
    )

    self_matches = theme_tokens.filter(F.size("tokens") == 1).select(
        "theme_word", "token"
    )
    self_matches = self_matches.withColumn("score", F.lit(1.0))
    rank_window = Window.partitionBy("theme_word").orderBy(
        quantize_score("similarity").desc(), "word"
    )
    return (
        self_matches.union(neighbours.select(*self_matches.columns))
        .filter(F.col("token") != F.col("theme_word"))
        .groupBy("theme_word", F.col("token").alias("word"))
        .agg(F.max("score").alias("similarity"))
        .withColumn("position", F.row_number().over(rank_window))
    )


def expand_themes(
    messages: DataFrame, listeners: DataFrame, messages_per_batch: int = 10
) -> DataFrame:
    """Expand each theme word with related words until they match ``messages_per_batch`` on average.

    Position 0 is the original word, matched as a substring; related words match whole tokens.
    ``n_messages`` is the cumulative count of distinct messages matched up to a row's position, and
    ``enough`` flags whether it meets the target. For expanded themes the counts are estimated from
    one theta sketch per word, and are exact up to 4,096 messages.
    """
    messages = checkpointed(messages.select("seq", "batch_id", "text"))
    target_count = messages_per_batch * max(
        messages.select("batch_id").distinct().count(), 1
    )
    original_words = checkpointed(
        compute_word_coverage(messages, listeners).select(
            "theme_word",
            F.lit(0).alias("position"),
            F.col("theme_word").alias("word"),
            F.lit(1.0).alias("similarity"),
            "n_messages",
            (F.col("n_messages") >= target_count).alias("enough"),
        )
    )
    rare_words = original_words.filter(~F.col("enough")).drop("n_messages", "enough")
    related_words = find_related_words(
        messages, rare_words, USES_PER_MESSAGE * target_count
    )
    word_lists = checkpointed(with_patterns(rare_words.unionByName(related_words)))

    matches = match_word_lists(messages, word_lists, ["seq"])
    sketches = matches.groupBy(*PATTERN_COLUMNS).agg(
        F.theta_sketch_agg("seq").alias("sketch")
    )
    sketches = (
        word_lists.select(*PATTERN_COLUMNS)
        .distinct()
        .join(sketches, PATTERN_COLUMNS, "left")
    )
    cumulative_window = Window.partitionBy("theme_word").orderBy("position")
    cumulative_count = F.theta_sketch_estimate(
        F.theta_union_agg("sketch").over(cumulative_window)
    )
    expanded_words = (
        salted_join(word_lists, sketches, PATTERN_COLUMNS, spread_by="theme_word")
        .withColumn("n_messages", F.coalesce(cumulative_count, F.lit(0)))
        .withColumn("enough", F.col("n_messages") >= target_count)
        .withColumn("times_met", F.count_if("enough").over(cumulative_window))
        .filter(F.col("times_met") <= F.col("enough").cast("int"))
    )
    return original_words.filter("enough").union(
        expanded_words.select(*original_words.columns)
    )
