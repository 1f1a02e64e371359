"""Matching by latent topics, learned from all lyrics by expectation maximisation.

The model is latent Dirichlet allocation with point estimates (Asuncion and others 2009). In a pass,
each task shares the words of its tracks among the topics and returns one table of sums. That table
and the model have a number for each topic and term, whatever the size of the catalog.
"""

import math
import warnings
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lyrictide.defaults import TOP_K
from lyrictide.functions.weights import l2_norm
from lyrictide.operators import kernels
from lyrictide.operators.index import Index
from lyrictide.operators.scoring import playlists
from lyrictide.operators.vocabulary import Vocabulary
from lyrictide.runtime import checkpointed

# Every topic is credited with this much of every term, so that no word is impossible in it.
TERM_PRIOR = 0.05

PLAYLIST_SCHEMA = (
    "position int, track_id string, artist string, title string, score double, topic int, "
    "topic_words array<string>"
)


def fit_topic_model(
    index: Index,
    n_topics: int = 16,
    tolerance: float = 2e-3,
    max_passes: int = 200,
    seed: int = 1,
) -> np.ndarray:
    """Return the probability of each term, by row, in each topic, by column.

    Passes over all tracks go on until one improves the likelihood by less than ``tolerance``.
    """
    if index.tracks.isEmpty():
        raise ValueError("Topics can't be learned from an empty index.")
    tracks = index.tracks.select("term_ids", "tfs")
    counts = np.random.default_rng(seed).exponential(
        size=(index.vocabulary.width, n_topics)
    )
    fit = -math.inf
    for _ in range(max_passes):
        tally = partial(kernels.tally_topics, model=counts / counts.sum(axis=0))
        sums = (
            tracks.mapInArrow(tally, "term_id int, counts array<double>, fit double")
            .groupBy("term_id")
            .agg(
                F.sum("fit"),
                *[F.sum(F.col("counts")[topic]) for topic in range(n_topics)],
            )
        )
        term_ids, fits, *columns = (
            column.to_numpy() for column in sums.toArrow().columns
        )
        counts = np.full(counts.shape, TERM_PRIOR)
        counts[term_ids] += np.column_stack(columns)
        before, fit = fit, fits.sum()
        if fit - before <= tolerance * abs(fit):
            break
    else:
        warnings.warn(f"The topics have not settled after {max_passes} passes.")
    return counts / counts.sum(axis=0)


def infer_topic_vectors(
    vectors: DataFrame, columns: Sequence[str], model: np.ndarray
) -> DataFrame:
    """Restate word vectors as their shares of each topic, with the leading one as ``topic``."""
    infer = F.arrow_udf(kernels.make_topic_inference_fn(model), "array<double>")
    return vectors.select(*columns, infer("term_ids", "tfs").alias("shares")).select(
        *columns,
        (F.array_position("shares", F.array_max("shares")) - 1)
        .cast("int")
        .alias("topic"),
        F.sequence(F.lit(0), F.size("shares") - 1).alias("term_ids"),
        F.col("shares").alias("weights"),
        l2_norm("shares").alias("norm"),
    )


def topic_words(
    model: np.ndarray, vocabulary: Vocabulary, n_words: int = 5
) -> DataFrame:
    """Return each ``topic`` with its likeliest display words as ``topic_words``."""
    likeliest = np.argsort(-model, axis=0, kind="stable")[:n_words].T
    topics = pa.table({"topic": range(len(likeliest)), "term_ids": likeliest.tolist()})
    terms = vocabulary.header.sparkSession.createDataFrame(topics).select(
        "topic", F.posexplode("term_ids").alias("place", "term_id")
    )
    words = F.sort_array(F.collect_list(F.struct("place", "display")))["display"]
    named = terms.join(vocabulary.lookup("term_id", "display"), "term_id")
    return named.groupBy("topic").agg(words.alias("topic_words"))


def build_topic_playlists(
    queries: DataFrame,
    keys: Sequence[str],
    index: Index,
    model: np.ndarray,
    k: int = TOP_K,
) -> DataFrame:
    """Return each query's ``k`` tracks with the most similar mixture, and each one's main topic."""
    mixtures = checkpointed(infer_topic_vectors(queries, keys, model))
    tracks = infer_topic_vectors(index.tracks, ["track_id", "artist", "title"], model)
    found = playlists(mixtures, keys, tracks, k, carry=["artist", "title", "topic"])
    described = F.broadcast(topic_words(model, index.vocabulary))  # one row per topic
    return found.join(described, "topic").select(
        *keys, *StructType.fromDDL(PLAYLIST_SCHEMA).names
    )
