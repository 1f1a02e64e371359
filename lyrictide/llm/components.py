"""Connected components using per-partition union-find and iterative graph contraction.

Each task runs union-find on a bounded partition of the edges and picks the lowest-priority node of
each set as its root. The graph is contracted to those roots, and the next iteration processes the
remaining edges. Priorities are reseeded every iteration, so even long chains converge quickly.
Edges are partitioned by both endpoints, so neither a large component nor a high-degree node has to
fit in one task.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyrictide.llm.batches import map_records
from lyrictide.runtime import empty_table
from lyrictide.sources.scratch import Scratch

ROOT_SCHEMA = "node bigint, root bigint, priority bigint"


def connected_components(
    links: DataFrame, scratch: Scratch, links_per_task: int = 250_000
) -> DataFrame:
    """Label each ``node`` of the materialised edge list ``(a, b)`` with its ``component`` root."""
    labels = empty_table(links.sparkSession, "node bigint, component bigint")
    for iteration in count():
        n_tasks = -(-links.count() // links_per_task)
        if not n_tasks:
            break
        partitioned = (
            links.repartition(n_tasks, "a", "b") if n_tasks > 1 else links.coalesce(1)
        )
        local_roots = map_records(
            partitioned, partial(_union_find, seed=iteration), ROOT_SCHEMA
        )
        roots = local_roots.groupBy("node").agg(
            F.min_by("root", "priority").alias("component")
        )
        roots = scratch.store(roots)
        labels = (
            scratch.store(_relabel_with_roots(labels, "component", roots))
            if iteration
            else roots
        )
        if n_tasks == 1:
            break
        links = _relabel_with_roots(
            _relabel_with_roots(links, "a", roots), "b", roots
        ).filter(F.col("a") != F.col("b"))
        links = scratch.store(links.distinct())
    return labels


def min_label_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each non-root ``node`` of the edge list ``(a, b)`` with its ``component``.

    A component's root and label is its minimum node. Only built-in functions are used: each node
    points to its minimum neighbour, pointer jumping resolves the pointers to roots, and the graph
    is contracted to those roots.
    """
    links = scratch.store(links)
    labels = links.toDF("node", "component").limit(0)
    while not links.isEmpty():
        max_node = F.greatest("a", "b").alias("node")
        min_node = F.least("a", "b")
        roots = scratch.store(
            links.groupBy(max_node).agg(F.min(min_node).alias("component"))
        )
        while not roots.join(roots.toDF("component", "next"), "component").isEmpty():
            roots = scratch.store(_relabel_with_roots(roots, "component", roots))
        labels = scratch.store(
            _relabel_with_roots(labels, "component", roots).union(roots)
        )
        links = _relabel_with_roots(
            _relabel_with_roots(links, "a", roots), "b", roots
        ).filter(F.col("a") != F.col("b"))
        links = scratch.store(links.distinct())
    return labels


def _relabel_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF(column, "new_name"), column, "left")
    return joined.withColumn(column, F.coalesce("new_name", column)).select(*df.columns)


def _union_find(
    links: Iterator[tuple[int, int]], seed: int
) -> Iterator[tuple[int, int, int]]:
    parents = {}

    def priority(node: int) -> int:
        return xxhash.xxh3_64_intdigest(node.to_bytes(8, signed=True), seed) >> 1

    def find(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for a, b in links:
        root, other_root = sorted((find(a), find(b)), key=priority)
        parents[other_root] = root
    for node in parents:
        root = find(node)
        yield node, root, priority(root)
