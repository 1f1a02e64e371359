"""Cluster near-duplicate documents using SuperMinHash, LSH banding, verification and union-find.

Documents with identical shingle sets collapse into one node. Nodes with a matching signature band
share a bucket, and buckets with the same minimum digest form a cell. Each text is therefore
shuffled to only a few cells, rather than once per band or candidate. A task compares the full
shingle sets in a cell and emits only the edges of a spanning forest. Candidate pairs are never
materialised as rows.

A cell too large for one task is first split into overlapping tiles, which connects a large cluster
of near duplicates at linear cost. Only nodes left outside the cell's largest component are then
compared with the whole cell, block by block. Every candidate pair is thus either verified or
already connected.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyrictide.llm.batches import list_array, apply_text_kernel, struct_array
from lyrictide.llm.components import connected_components
from lyrictide.llm.documents import (
    DOC_KEY,
    to_doc_id,
    threshold_to_fraction,
    add_doc_key,
    restore_doc_columns,
    text_or_empty,
    join_annotations,
)
from lyrictide.llm.superminhash import (
    MAX_SLOTS,
    band_hashes,
    build_shingle_sets,
    compute_signatures,
)
from lyrictide.llm.words import mix64, prefix_sums
from lyrictide.runtime import broadcast_if_small, checkpointed
from lyrictide.sources.scratch import Scratch

SKETCH_SCHEMA = "n_shingles bigint, digest bigint, checksum bigint, bands array<bigint>"
SET_KEY = ["digest", "checksum"]


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity, LSH and tiling parameters for near-duplicate detection.

    With 42 bands of 6 rows, the false negative rate is about 3e-6 for a pair at the 0.8 threshold
    and 2e-9 for one at 0.85. A lower threshold needs fewer rows per band. Tiles hold about
    ``tile_docs`` documents or ``tile_bytes`` of text; tile size does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 42
    band_rows: int = 6
    tile_docs: int = 256
    tile_bytes: int = 4 << 20

    def __post_init__(self):
        threshold_to_fraction(self.threshold)
        if not 0 < self.n_bands * self.band_rows <= MAX_SLOTS:
            raise ValueError(f"A signature has 1 to {MAX_SLOTS} slots.")


def group_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id in the row's cluster) and ``kept``.

    Shingles are word n-grams, split on ASCII whitespace with A-Z lowercased. A text shorter than
    the shingle size has one shingle. Documents share an edge if the Jaccard similarity of their
    shingle sets meets the threshold, and clusters are the connected components. The first document
    in each cluster is marked ``kept``.

    Null, empty and whitespace-only texts have no shingles and form singleton clusters. Long texts
    are not truncated. Rows with the same id and text count as one document and get the same result.
    See ``documents`` for the ordering of duplicate and null ids, and for handling of other columns
    and empty tables.
    """
    keyed_docs = add_doc_key(docs)
    doc_key = F.struct(*DOC_KEY)
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.store(_compute_sketches(keyed_docs, config))
        nodes = scratch.store(
            sketches.filter(F.col("n_shingles") > 0)
            .groupBy(*SET_KEY)
            .agg(
                F.min(doc_key).alias("first"),
                F.max("load").alias("load"),
                F.any_value("bands").alias("bands"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        labelled_nodes = nodes.join(
            _find_components(keyed_docs, nodes, config, scratch), "node", "left"
        ).select(*SET_KEY, "first", F.coalesce("component", "node").alias("component"))
        representatives = scratch.store(
            labelled_nodes.groupBy("component").agg(F.min("first").alias("head"))
        )
        clusters = sketches.join(
            labelled_nodes.join(representatives, "component"), SET_KEY, "left"
        ).select(*DOC_KEY, "n_shingles", F.coalesce("head", doc_key).alias("head"))
        keyed_docs = join_annotations(keyed_docs, clusters.distinct())
    return restore_doc_columns(
        keyed_docs,
        docs,
        n_shingles=F.col("n_shingles"),
        component_id=to_doc_id(F.col("head.doc_no")),
        kept=F.col("head") == doc_key,
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep one row per ``group_near_duplicates`` cluster, also dropping exact duplicate rows."""
    keyed_docs = add_doc_key(docs)
    clustered_docs = group_near_duplicates(
        keyed_docs.withColumn("doc_id", F.col("doc_no")), config
    )
    return restore_doc_columns(
        clustered_docs.filter("kept")
        .select(*keyed_docs.columns)
        .dropDuplicates(DOC_KEY),
        docs,
    )


def _compute_sketches(keyed_docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Return each row's 128-bit digest, band hashes and ``load`` (fraction of tile capacity)."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(texts, config.shingle_words)
        signatures = compute_signatures(
            shingles, offsets, config.n_bands * config.band_rows
        )
        bands = band_hashes(signatures, config.n_bands)
        hashes = mix64(shingles)
        return struct_array(
            n_shingles=np.diff(offsets),
            digest=np.diff(prefix_sums(hashes)[offsets]).view(np.int64),
            checksum=np.diff(prefix_sums(mix64(hashes))[offsets]).view(np.int64),
            bands=list_array(bands.ravel(), np.arange(len(texts) + 1) * config.n_bands),
        )

    load = F.greatest(
        F.octet_length("text") / config.tile_bytes, F.lit(1 / config.tile_docs)
    )
    sketches = keyed_docs.withColumn(
        "sketch", apply_text_kernel(sketch_batch, SKETCH_SCHEMA, text_or_empty())
    )
    return sketches.select(
        *DOC_KEY, "sketch.*", F.least(load, F.lit(0.5)).alias("load")
    )


def _find_components(
    keyed_docs: DataFrame, nodes: DataFrame, config: NearDedupConfig, scratch: Scratch
) -> DataFrame:
    """Return the ``component`` of each node with at least one edge."""
    node_bands = nodes.select(
        "node", "digest", "load", F.explode("bands").alias("band")
    )
    buckets = node_bands.groupBy("band").agg(
        F.min("digest").alias("cell"), F.count("*").alias("size")
    )
    buckets = scratch.store(buckets.filter(F.col("size") > 1).drop("size"))
    members = node_bands.join(broadcast_if_small(buckets), "band").select(
        "cell", "node", "load"
    )
    members = scratch.store(members.distinct())
    candidate_keys = scratch.store(
        nodes.join(members, "node", "left_semi").select("node", "first.*")
    )
    texts = keyed_docs.join(broadcast_if_small(candidate_keys), DOC_KEY).select(
        "node", "text"
    )
    texts = scratch.store(texts.dropDuplicates(["node"]))

    cells = members.groupBy("cell").agg(F.ceil(F.sum("load")).alias("n_blocks"))
    large_cells = scratch.store(cells.filter(F.col("n_blocks") > 1))
    n_large = large_cells.count()
    members = members.join(broadcast_if_small(large_cells, n_large), "cell", "left")
    n_tiles = F.coalesce(2 * F.col("n_blocks") - 1, F.lit(1))
    tile_ids = F.array_distinct(
        F.array(_assign_block(n_tiles, seed=0), _assign_block(n_tiles, seed=1))
    )
    edges = scratch.store(
        _find_similarity_edges(
            members.withColumn("tile", F.explode(tile_ids)), texts, config
        )
    )
    components = connected_components(edges, scratch)

    if not n_large:
        return components
    large_cell_nodes = members.dropna(subset="n_blocks").drop("n_blocks")
    large_cell_nodes = large_cell_nodes.join(
        _find_isolated_nodes(texts.join(large_cell_nodes, "node", "left_semi"), config),
        "node",
        "left_anti",
    )
    large_cell_nodes = large_cell_nodes.join(components, "node", "left")
    large_cell_nodes = scratch.store(
        large_cell_nodes.withColumn("component", F.coalesce("component", "node"))
    )
    residual_edges = scratch.store(
        _find_similarity_edges(_build_residual_tiles(large_cell_nodes), texts, config)
    )
    return connected_components(edges.union(residual_edges), scratch)


def _assign_block(n_blocks: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64("cell", "node", F.lit(seed)), n_blocks)


def _find_isolated_nodes(texts: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Return nodes with too many unshared shingles to meet the threshold with any other node.

    Documents that share only a passage can fill large cells; pruning them avoids comparing them.
    """

    def shingle_batch(batch: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(batch, config.shingle_words)
        return list_array(shingles.view(np.int64), offsets)

    min_jaccard = threshold_to_fraction(config.threshold)
    size = F.col("size").cast("bigint")
    return (
        texts.select(
            "node",
            apply_text_kernel(shingle_batch, "array<bigint>", F.col("text")).alias(
                "set"
            ),
        )
        .select(
            "node", F.size("set").alias("size"), F.explode_outer("set").alias("shingle")
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("uses"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        .filter(F.col("uses") == 1)
        .groupBy("node", "size")
        .count()
        .filter(
            min_jaccard.denominator * (size - F.col("count"))
            < min_jaccard.numerator * size
        )
        .select("node")
    )


def _build_residual_tiles(members: DataFrame) -> DataFrame:
    """Pair each block of nodes outside a cell's largest component with every block of the cell."""
    component_loads = members.groupBy("cell", "component").agg(
        F.sum("load").alias("load")
    )
    cells = component_loads.groupBy("cell").agg(
        F.max(F.struct("load", "component"))["component"].alias("main"),
        F.ceil(F.sum("load") - F.max("load")).alias("n_rows"),
        F.ceil(F.sum("load")).alias("n_columns"),
    )
    n_rows = F.col("n_rows")
    n_columns = F.col("n_columns")
    row_start = _assign_block(n_rows, seed=0) * n_columns
    row_tiles = F.sequence(row_start, row_start + n_columns - 1)
    column_tiles = F.sequence(
        _assign_block(n_columns, seed=1), n_rows * n_columns - 1, n_columns
    )
    in_largest_component = F.col("component") == F.col("main")
    tile_ids = F.when(in_largest_component, column_tiles).otherwise(
        F.array_union(column_tiles, row_tiles)
    )
    # Floating-point sums can differ on recomputation, so checkpoint the grid before using it.
    grids = checkpointed(cells.filter(n_rows > 0))
    return members.join(broadcast_if_small(grids), "cell").withColumn(
        "tile", F.explode(tile_ids)
    )


def _find_similarity_edges(
    members: DataFrame, texts: DataFrame, config: NearDedupConfig
) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        shingles, offsets = build_shingle_sets(
            tile["text"].combine_chunks(), config.shingle_words
        )
        roots = cluster_similar_sets(shingles, offsets, config.threshold)
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        return pa.table({"a": nodes[roots[non_roots]], "b": nodes[non_roots]})

    tiles = (
        members.select("cell", "tile", "node")
        .join(texts, "node")
        .groupBy("cell", "tile")
    )
    return tiles.applyInArrow(find_tile_edges, "a bigint, b bigint")


def cluster_similar_sets(
    shingles: np.ndarray, offsets: np.ndarray, threshold: float
) -> np.ndarray:
    """Label each non-empty set with the smallest index in its connected component of similar sets.

    Each component is expanded by comparing its members with the unvisited sets.
    """
    min_jaccard = threshold_to_fraction(threshold)
    sizes = np.diff(offsets)
    unique_shingles, codes = np.unique(shingles, return_inverse=True)
    in_current = np.zeros(len(unique_shingles), bool)
    roots = np.arange(len(sizes))
    unvisited, unvisited_codes, stack = roots.copy(), codes, []
    while len(unvisited):
        current = stack.pop() if stack else unvisited[0]
        current_codes = codes[offsets[current] : offsets[current + 1]]
        unvisited_sizes = sizes[unvisited]
        in_current[current_codes] = True
        starts = np.cumsum(unvisited_sizes) - unvisited_sizes
        intersection_sizes = np.add.reduceat(
            in_current[unvisited_codes], starts, dtype=np.int64
        )
        in_current[current_codes] = False
        union_sizes = sizes[current] + unvisited_sizes - intersection_sizes
        is_similar = (
            min_jaccard.denominator * intersection_sizes
            >= min_jaccard.numerator * union_sizes
        )
        if is_similar.any():
            roots[unvisited[is_similar]] = roots[current]
            stack += [
                neighbour
                for neighbour in unvisited[is_similar].tolist()
                if neighbour != current
            ]
            unvisited_codes = unvisited_codes[np.repeat(~is_similar, unvisited_sizes)]
            unvisited = unvisited[~is_similar]
    return roots
