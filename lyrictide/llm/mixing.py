"""Sampling a corpus so that its tokens meet target shares in several dimensions at once.

Tokens are summed into cells, one for each combination of source, language and topic. Iterative
proportional fitting scales the cells' weights to each dimension's targets in turn until they stop
moving. A cell's weight, at most 1, is then the probability with which its documents are kept.
All of it runs in built-in functions.
"""

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lyrictide.functions.evaluation import evaluate_once
from lyrictide.llm.documents import (
    DOC_KEY,
    add_doc_key,
    restore_doc_columns,
    text_or_empty,
)
from lyrictide.runtime import broadcast_if_small, checkpointed
from lyrictide.sources.scratch import Scratch

# Weights by value, or an exponent for the present token shares: 1 holds them, 0 evens them out.
Target = Mapping[str | None, float] | float

SWEEPS_PER_JOB = 5
CELLS_PER_TASK = 200_000
# The weight of a value that can't supply its target would otherwise grow without end.
MAX_WEIGHT = 1e12


def mix_sources(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``n_tokens``, calibrated ``probability``, and whether it is ``kept``.

    ``targets`` has a ``Target`` for each column to balance. The kept documents are expected to hold
    ``token_share`` of all tokens. ``tokens`` counts those of a document, by default as its words.
    The draw is a hash of id, text and ``seed``, so reruns and retries keep the same documents.

    Null is a value like any other in a balanced column. Null and empty texts, and null or negative
    counts, are no tokens; such documents are drawn like the rest of their cell. Long texts count in
    full. Repeated rows all count, and are kept or dropped together. See ``documents`` for null ids,
    other columns and empty tables, and ``calibrate`` for targets that can't be met.
    """
    if tokens is None:
        tokens = F.size(F.array_remove(F.split(text_or_empty(), r"\s"), ""))
    cell = evaluate_once(F.array(*[F.col(name).cast("string") for name in targets]))
    rows = add_doc_key(
        docs, cell=cell, n_tokens=F.greatest(tokens.cast("bigint"), F.lit(0))
    )
    cells = rows.groupBy("cell").agg(F.sum("n_tokens").alias("n_tokens"))
    rates = calibrate(cells, list(targets.values()), token_share).select(
        "cell", "probability"
    )

    draw = F.shiftrightunsigned(F.xxhash64(*DOC_KEY, F.lit(seed)), 11) / 2**53
    return restore_doc_columns(
        rows.join(broadcast_if_small(rates), "cell"),
        docs,
        n_tokens=F.col("n_tokens"),
        probability=F.col("probability"),
        kept=draw < F.col("probability"),
    )


def calibrate(
    cells: DataFrame,
    targets: list[Target],
    token_share: float,
    tolerance: float = 1e-5,
    max_sweeps: int = 200,
) -> DataFrame:
    """Add a ``probability`` to cells, which have ``n_tokens`` and a value per target in ``cell``.

    Weights count relative to those of the other values that have tokens; a value without a weight
    gets nothing. No document is drawn twice, so a value with too few tokens gives all it has and
    the others make up the rest. Where targets contradict each other, the later one wins. Raking
    ends when a sweep moves no probability by more than ``tolerance``, or with a warning after
    ``max_sweeps``.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "Mixing needs a target, and a token share above 0 and at most 1."
        )
    with Scratch(cells.sparkSession) as scratch:
        cells = scratch.store(cells)
        n_cells, n_tokens = cells.agg(F.count("*"), F.sum("n_tokens")).first()
        table = cells.withColumn("weight", F.lit(float(token_share)))
        for axis, target in enumerate(targets):
            wanted = _compute_target_tokens(
                cells, axis, target, token_share * (n_tokens or 0)
            )
            table = _join_on_axis(table, broadcast_if_small(wanted, n_cells), axis)
        table = scratch.store(table)

        for _ in range(0, max_sweeps, SWEEPS_PER_JOB):
            for _ in range(SWEEPS_PER_JOB):
                table = table.withColumn("before", _sampling_probability())
                for axis in range(len(targets)):
                    table = _rake_weights(
                        _add_marginals(table, axis, n_cells, scratch), axis
                    )
            table = scratch.store(table)
            if table.filter(
                F.abs(_sampling_probability() - F.col("before")) > tolerance
            ).isEmpty():
                break
        else:
            warnings.warn(
                f"The mixing targets are still not met after {max_sweeps} sweeps."
            )
        return checkpointed(
            table.select(
                "cell", "n_tokens", _sampling_probability().alias("probability")
            )
        )


def _sampling_probability() -> Column:
    return F.least("weight", F.lit(1.0))


def _compute_target_tokens(
    cells: DataFrame, axis: int, target: Target, budget: float
) -> DataFrame:
    margins = cells.groupBy(F.col("cell")[axis].alias("value")).agg(
        F.sum("n_tokens").alias("has")
    )
    if isinstance(target, Mapping):
        if min(target.values(), default=-1) < 0:
            raise ValueError("A target needs weights, none of them negative.")
        values = F.array(*[F.lit(value).cast("string") for value in target])
        weights = F.array(*[F.lit(float(weight)) for weight in target.values()])
        own = F.zip_with(
            values, weights, lambda v, w: F.when(v.eqNullSafe(F.col("value")), w)
        )
        claim = F.array_max(own)
    else:
        claim = F.pow("has", float(target))
    claim = F.coalesce(F.when(F.col("has") > 0, claim), F.lit(0.0))
    claims = margins.select("value", claim.alias("claim"))
    total = claims.agg(F.sum("claim")).first()[0] or 1.0
    return claims.select(
        "value", (F.col("claim") * (budget / total)).alias(f"wanted_{axis}")
    )


def _add_marginals(
    table: DataFrame, axis: int, n_cells: int, scratch: Scratch
) -> DataFrame:
    """Add the tokens that are ``expected`` of all cells with the same value on an axis.

    A table that fits one task is summed there, so that many steps run without a shuffle or a job.
    """
    value = F.col("cell")[axis]
    expected = F.sum(F.col("n_tokens") * _sampling_probability())
    if n_cells <= CELLS_PER_TASK:
        return table.coalesce(1).withColumn(
            "expected", expected.over(Window.partitionBy(value))
        )
    table = scratch.store(table)
    margins = scratch.store(
        table.groupBy(value.alias("value")).agg(expected.alias("expected"))
    )
    return _join_on_axis(table, broadcast_if_small(margins), axis)


def _join_on_axis(table: DataFrame, by_value: DataFrame, axis: int) -> DataFrame:
    return table.join(by_value, F.col("cell")[axis].eqNullSafe(F.col("value"))).drop(
        "value"
    )


def _rake_weights(table: DataFrame, axis: int) -> DataFrame:
    factor = F.coalesce(F.try_divide(f"wanted_{axis}", "expected"), F.lit(1.0))
    weight = F.least(F.col("weight") * factor, F.lit(MAX_WEIGHT))
    return table.withColumn("weight", weight).drop("expected")
