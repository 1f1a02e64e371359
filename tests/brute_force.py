"""Pure-Python reference implementations of decoding and vector math for testing Spark operators."""

import json
import math
from collections import Counter

from tests.support import create_df, collect_dicts


def reference_decode(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    if not payload:
        return "blank", None
    try:
        parsed = json.loads(payload, parse_constant=reject_constant)
    except ValueError:
        return "malformed", None
    if not isinstance(parsed, dict):
        return "malformed", None
    return (
        ("textless", None)
        if parsed.get("text") is None
        else ("message", parsed["text"])
    )


def length(vector):
    return math.sqrt(sum(weight**2 for weight in vector.values()))


def cosine(left, right):
    dot_product = sum(
        left[term] * right[term] for term in sorted(left.keys() & right.keys())
    )
    return dot_product and dot_product / length(left) / length(right)


def compute_normalized_centroid(vectors):
    total = Counter()
    for vector in vectors:
        norm = length(vector)
        total.update({term: weight / norm for term, weight in vector.items()})
    return dict(total)


def sort_by_score(scores):
    """Return the positive ``scores`` in playlist order: by score descending, then by name."""
    positive_scores = [(name, score) for name, score in scores.items() if score > 0]
    return sorted(positive_scores, key=lambda pair: (-round(pair[1], 9), pair[0]))


def rank_top_k(scores, k):
    """Return (name, rank, score) for the top ``k`` positive ``scores``, including ties."""
    sorted_scores = sort_by_score(scores)
    rounded_scores = [round(score, 9) for _, score in sorted_scores]
    ranked = [
        (name, rounded_scores.index(round(score, 9)) + 1, score)
        for name, score in sorted_scores
    ]
    return [row for row in ranked if row[1] <= k]


def collect_vectors(df, *keys):
    """Collect a DataFrame of vectors into a dictionary; a single key isn't wrapped in a tuple."""
    return {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): dict(
            zip(row["term_ids"], row["weights"])
        )
        for row in collect_dicts(df)
    }


def create_vector_df(spark, vectors, key_schema):
    """Create a DataFrame of vectors from a dictionary with scalar or tuple keys."""
    rows = [
        (
            *(k if isinstance(k, tuple) else [k]),
            sorted(v),
            [v[t] for t in sorted(v)],
            length(v),
        )
        for k, v in vectors.items()
    ]
    schema = f"{key_schema}, term_ids array<int>, weights array<double>, norm double"
    return create_df(spark, rows, schema)
