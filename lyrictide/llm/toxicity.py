"""Toxicity scoring for deobfuscated text (see ``deobfuscation``).

A single insult makes a text toxic regardless of its length, so the classifier is a noisy-OR model:
each cue (a word or word prefix) has an independent probability of making the text toxic. Cues and
their probabilities are learned from labels. Scores depend only on the text.
"""

import math
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyrictide.llm.batches import apply_batch_kernel
from lyrictide.llm.deobfuscation import (
    CharacterModel,
    Deobfuscator,
    fit_character_model,
    deobfuscate_texts,
)
from lyrictide.llm.documents import text_or_empty
from lyrictide.runtime import broadcast_if_small
from lyrictide.sources.scratch import Scratch

# Cues ending in this marker match whole words; all others match word prefixes.
WORD_END = " "
STEM_LENGTHS = range(3, 9)
# A log-likelihood ratio high enough that very few of the many benign cues reach it by chance.
SIGNIFICANCE_THRESHOLD = 10.0
EM_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """The character model, per-cue probabilities and leak probability for texts with no cues."""

    characters: CharacterModel
    cues: dict[str, float]
    leak: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_cues: int = 2_000,
) -> ToxicityModel:
    """Fit the character model on all ``docs``, and the classifier on ``labels`` (doc_id, toxic).

    The classifier trains on the ``max_examples`` labelled ids with the lowest hashes, using the
    ``max_cues`` cues most associated with toxicity as candidates. Null labels and null ids are
    ignored. Identical texts are deduplicated into one example, which is toxic if any of its labels
    is. With no toxic examples, the model has no cues and scores every text near 0.
    """
    character_model = fit_character_model(docs)
    with Scratch(docs.sparkSession) as scratch:
        sampled_labels = scratch.store(
            labels.select("doc_id", (F.col("toxic").cast("int") > 0).alias("is_toxic"))
            .dropna()
            .distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id", "is_toxic")
            .limit(max_examples)
        )
        texts = (
            docs.select("doc_id", text_or_empty().alias("text"))
            .join(broadcast_if_small(sampled_labels, max_examples), "doc_id")
            .groupBy("text")
            .agg(F.bool_or("is_toxic").alias("is_toxic"))
        )
        deobfuscated = deobfuscate_texts(texts, character_model).withColumn(
            "cues", _extract_cues(F.col("restored"))
        )
        examples = scratch.store(deobfuscated.select("is_toxic", "cues"))
        candidates = _select_candidate_cues(examples, max_cues)
        candidate_array = F.split(F.lit("\n".join(candidates)), "\n")
        columns = {
            "draw": F.xxhash64("cues"),
            "cues": F.array_intersect("cues", candidate_array),
        }
        # Apply the limit again, since one id can have multiple texts.
        table = (
            examples.withColumns(columns).orderBy("draw").limit(max_examples).toArrow()
        )

    cues = table["cues"].combine_chunks()
    cue_probs, leak = fit_noisy_or(
        pc.list_parent_indices(cues).to_numpy(),
        pc.index_in(cues.flatten(), pa.array(list(candidates), pa.string())).to_numpy(),
        table["is_toxic"].to_numpy(),
        np.array(list(candidates.values())) > SIGNIFICANCE_THRESHOLD,
    )
    learned_cues = {
        cue: prob for cue, prob in zip(candidates, cue_probs.tolist()) if prob
    }
    return ToxicityModel(character_model, learned_cues, leak)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the sorted ``cues`` matched in each deobfuscated text.

    Null and empty texts have no cues and get the minimum score. Long texts are not truncated, and
    texts with the same cues get the same score. Rows are scored independently, so duplicates and
    null ids are allowed. Existing columns with the output names are overwritten, and empty input
    produces empty output.
    """
    deobfuscator = Deobfuscator(
        docs.sparkSession.sparkContext.broadcast(model.characters)
    )
    cue_probs, leak = model.cues, model.leak
    automaton = ahocorasick.Automaton()
    for pattern in {cue.removesuffix(WORD_END) for cue in cue_probs}:
        automaton.add_word(pattern, pattern)
    automaton.make_automaton()

    def score_text(text: str) -> tuple[float, list[str]]:
        padded_text, matches = f" {text} ", set()
        for end_index, pattern in automaton.iter(padded_text) if cue_probs else ():
            if not padded_text[end_index - len(pattern)].isalpha():
                matches.add(pattern)
                if not padded_text[end_index + 1].isalpha():
                    matches.add(pattern + WORD_END)
        cues = sorted(matches & cue_probs.keys())
        return 1 - (1 - leak) * math.prod(1 - cue_probs[cue] for cue in cues), cues

    def score_batch(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"score": pa.float64(), "cues": pa.list_(pa.string())})
        return pa.array(
            map(score_text, deobfuscator.restore_all(texts.to_pylist())), result_type
        )

    scored = apply_batch_kernel(
        score_batch, "score double, cues array<string>", text_or_empty()
    )
    return docs.withColumns({"score": scored["score"], "cues": scored["cues"]})


def fit_noisy_or(
    example_ids: np.ndarray,
    cue_ids: np.ndarray,
    is_toxic: np.ndarray,
    is_significant: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Estimate the cue probabilities and leak probability from (example, cue) occurrence pairs.

    Expectation maximisation splits responsibility for each toxic example among its cues.
    Significant cues get a pseudocount of +1. All others get a pseudocount annealed from 0 to -1, so
    they are retained only if they explain examples that nothing else does.
    """
    n_cues = len(is_significant)
    n_occurrences = np.bincount(cue_ids, minlength=n_cues)
    toxic_mask = is_toxic[example_ids]
    example_ids = example_ids[toxic_mask]
    cue_ids = cue_ids[toxic_mask]
    cue_probs = np.bincount(cue_ids, minlength=n_cues) / (n_occurrences + 2)
    leak = 0.01
    for step in range(EM_STEPS):
        log_inactive_probs = np.bincount(
            example_ids, np.log1p(-cue_probs)[cue_ids], len(is_toxic)
        )
        toxic_probs = 1 - (1 - leak) * np.exp(log_inactive_probs)
        expected_counts = cue_probs * np.bincount(
            cue_ids, 1 / toxic_probs[example_ids], n_cues
        )
        prior = np.where(is_significant, 1, -min(2 * step / EM_STEPS, 1))
        cue_probs = np.maximum(expected_counts + prior, 0) / (n_occurrences + 2)
        leak = (leak * np.sum(1 / toxic_probs[is_toxic]) + 0.01) / (len(is_toxic) + 1)
    return cue_probs.round(6), max(round(float(leak), 6), 1e-6)


def _extract_cues(text: Column) -> Column:
    def extract_word_cues(word: Column) -> Column:
        whole_word = F.concat(word, F.lit(WORD_END))
        return F.array(
            whole_word, *[F.substring(whole_word, 1, length) for length in STEM_LENGTHS]
        )

    words = F.array_distinct(F.array_remove(F.split(text, r"\P{L}+"), ""))
    return F.array_distinct(F.flatten(F.transform(words, extract_word_cues)))


def _select_candidate_cues(examples: DataFrame, max_cues: int) -> dict[str, float]:
    """Return the cues most overrepresented in toxic examples, with their log-likelihood ratios.

    A prefix is scored excluding the examples that contain its top longer cue, so it isn't treated
    as toxic merely because an insult starts with it.
    """
    label = F.col("is_toxic").cast("int")
    base_rate = examples.agg((F.sum(label) + 1) / (F.count("*") + 2)).first()[0] or 0.5
    min_rate = (1 + base_rate) / 2
    top_cues = (
        examples.select("is_toxic", F.explode("cues").alias("cue"))
        .groupBy("cue")
        .agg(F.sum(label).alias("n_toxic"), F.count("*").alias("n_uses"))
        .filter(
            (F.col("n_toxic") > 1) & (F.col("n_toxic") > min_rate * F.col("n_uses"))
        )
        .orderBy(
            F.desc((F.col("n_toxic") - base_rate * F.col("n_uses")) / F.sqrt("n_uses")),
            "cue",
        )
        .limit(max_cues)
    )
    counts = {
        cue: cue_counts
        for cue, *cue_counts in zip(*top_cues.toArrow().to_pydict().values())
    }
    longer_cue_counts = {
        cue[:end]: counts[cue]
        for cue in sorted(counts, key=counts.get)
        for end in range(len(cue))
    }
    llr_by_cue = {}
    for cue, cue_counts in counts.items():
        n_toxic, n_total = np.subtract(cue_counts, longer_cue_counts.get(cue, 0))
        if n_toxic > max(1, min_rate * n_total):
            outcomes = (n_toxic, base_rate), (n_total - n_toxic, 1 - base_rate)
            llr_by_cue[cue] = sum(
                n * math.log(n / n_total / rate) for n, rate in outcomes if n
            )
    return llr_by_cue
