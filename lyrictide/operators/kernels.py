"""The work that a task of the recommender does in Python, mostly on one pair of blocks."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import attrgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lyrictide.defaults import SCORE_DECIMALS

GROUP_COLUMN = "block_group"
GROUPS_COLUMN = "block_groups"
# Numbers the rankings of one task, so that the pairs of each can be told apart.
RANKING_GROUP_COLUMN = "block_contest"

# Vectors of each side that are multiplied at a time, and numbers that are gathered for one matrix
# product: enough to hide Python's overhead, few enough to stay in the CPU cache.
CHUNK_ROWS = 4_096
PANEL_ROWS = 64
GATHERED_CELLS = 65_536

# Vectors are padded to a multiple of this length, so that many of them have the same shape.
PADDING = 8

# Scores that are further apart than this can't be equal at the precision of comparison.
TIE_MARGIN = 2 * 10.0**-SCORE_DECIMALS

# A task holds back so many bytes of leaders, in case later rows beat them.
MAX_BUFFER_BYTES = 96 << 20
# What a table takes in memory besides its rows.
TABLE_BYTES = 8 << 10

# The words of so many bytes of texts are paired with their neighbours at a time.
CONTEXT_BYTES = 16 << 20

# The steps of a histogram of scores from 0 to 1.
SCORE_LEVELS = 1_024

# A summary keeps this many evenly ranked scores, and a task merges so many tiles' into one.
SUMMARY_POINTS = 1_024
TILES_PER_SUMMARY = 16

# Steps in which a text's shares of the topics are estimated, and what each topic starts with.
MIXTURE_STEPS = 15
TOPIC_PRIOR = 0.06


def wrap_broadcast_kernel(kernel, few: pa.Table, schema: pa.Schema):
    """Adapt a kernel to ``mapInArrow``, with the whole of ``few`` in every task."""

    def run(batches):
        tables = (pa.Table.from_batches([batch]) for batch in batches)
        for output in kernel(few, tables):
            yield from output.select(schema.names).cast(schema).to_batches()

    return run


def wrap_block_pair_kernel(kernel, schema: pa.Schema):
    """Adapt a kernel to a partition with a block of ``few``, and after it the rows of ``many``."""

    def side(batch, name):
        return pa.Table.from_struct_array(batch[name].drop_null())

    def run(batches):
        held = []
        for batch in batches:
            held.append(side(batch, "few"))
            if batch["few"].null_count and (
                few := pa.concat_tables(held).combine_chunks()
            ):
                many = (side(later, "many") for later in chain([batch], batches))
                for output in kernel(few, many):
                    yield from output.select(schema.names).cast(schema).to_batches()

    return run


def wrap_packed_kernel(kernel, schema: pa.Schema):
    """Adapt a kernel to a partition of ``passing`` blocks, whose first row has the ``held`` one."""

    def unpack(block):
        return pa.ipc.open_stream(block.as_buffer()).read_all()

    def run(batches):
        rows = (
            row for batch in batches for row in zip(batch["held"], batch["passing"])
        )
        for held, first in rows:
            passing = map(unpack, chain([first], (block for _, block in rows)))
            for output in kernel(unpack(held), passing):
                yield from output.select(schema.names).cast(schema).to_batches(
                    CHUNK_ROWS
                )

    return run


def coalesce_batches(batches, max_bytes: float) -> Iterator[pa.Table]:
    """Join batches into tables of about ``max_bytes``."""
    held, n_bytes = [], 0
    for batch in batches:
        held.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= max_bytes:
            yield pa.Table.from_batches(held)
            held, n_bytes = [], 0
    if held:
        yield pa.Table.from_batches(held)


def pack_blocks(batches, max_bytes: float) -> Iterator[pa.RecordBatch]:
    """Turn every ``max_bytes`` of a partition into one binary ``block``."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for table in coalesce_batches(batches, max_bytes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
            writer.write_table(table.combine_chunks())
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def wrap_self_join_kernel(kernel, key: str, schema: pa.Schema):
    """Adapt a kernel to ``applyInArrow``, with each ``key`` of a group once on both sides."""

    def run(rows):
        rows = rows.take(
            np.unique(rows[key].to_numpy(), return_index=True)[1]
        ).combine_chunks()
        tables = [
            output.select(schema.names).cast(schema) for output in kernel(rows, [rows])
        ]
        return pa.concat_tables([schema.empty_table(), *tables])

    return run


def group_indices_by_label(labels: pa.Array) -> dict[str | None, np.ndarray]:
    """Return the positions at which each distinct label stands."""
    encoded = labels.dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    rows = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    return dict(zip(encoded.dictionary.to_pylist(), rows))


def pieces(rows, size: int) -> Iterator:
    """Cut a table or an array into consecutive pieces of at most ``size`` rows."""
    return (rows[start : start + size] for start in range(0, len(rows), size))


class UnitVectors(NamedTuple):
    """Sparse vectors of length 1, laid end to end."""

    lengths: np.ndarray
    term_ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Table) -> "UnitVectors":
        """Read vectors and divide each by its ``norm``."""
        term_ids = vectors["term_ids"].combine_chunks()
        lengths = term_ids.value_lengths().to_numpy()
        weights = vectors["weights"].combine_chunks().flatten().to_numpy()
        units = weights / np.repeat(vectors["norm"].to_numpy(), lengths)
        return cls(lengths, term_ids.flatten().to_numpy(), units)


class Chunk:
    """Some rows of ``many``, stacked by their number of terms for batched matrix products."""

    def __init__(self, rows: pa.Table):
        self.rows = rows
        lengths, term_ids, values = UnitVectors.of(rows)
        # The terms that occur get the slots from 1. Slot 0 takes all others, and the padding.
        occurs = np.append(np.bincount(term_ids) > 0, False)
        self.slots = np.cumsum(occurs) * occurs
        starts = np.cumsum(lengths) - lengths
        widths = lengths + -lengths % PADDING
        self.stacks = []
        for width in np.unique(widths):
            members = np.flatnonzero(widths == width)
            filled = np.arange(width) < lengths[members, None]
            places = (starts[members, None] + np.arange(width)) * filled
            slots = self.slots[term_ids[places]] * filled
            self.stacks.append((members, slots, values[places] * filled))

    def cosines(self, queries: pa.Table) -> np.ndarray:
        """Return a row of cosines for each of ``queries``; equal vectors here get equal results."""
        return np.minimum(self._products(queries, weighted=True), 1.0, order="C")

    def shared_terms(self, queries: pa.Table) -> np.ndarray:
        """Count the terms that each of ``queries`` has in common with each vector here."""
        return self._products(queries, weighted=False)

    def _products(self, queries: pa.Table, weighted: bool) -> np.ndarray:
        lengths, term_ids, values = UnitVectors.of(queries)
        owners = np.repeat(np.arange(len(queries)), lengths)
        dense = np.zeros((self.slots.max() + 1, len(queries)))
        dense[self.slots.take(term_ids, mode="clip"), owners] = (
            values if weighted else 1
        )

        products = np.empty((len(self.rows), 1, len(queries)))
        for members, slots, weights in self.stacks:
            factors = (weights if weighted else 1.0 * (slots > 0))[:, None, :]
            step = max(1, GATHERED_CELLS // (slots.shape[1] * len(queries)))
            for start in range(0, len(members), step):
                part = slice(start, start + step)
                products[members[part]] = factors[part] @ dense.take(
                    slots[part], axis=0
                )
        return products[:, 0].T


class Postings:
    """Some rows of ``many`` listed by term, so that a short query reads only its own terms."""

    def __init__(self, rows: pa.Table):
        self.rows = rows
        lengths, term_ids, values = UnitVectors.of(rows)
        order = np.argsort(term_ids, kind="stable")
        self.term_ids = term_ids[order]
        self.values = values[order]
        self.holders = np.repeat(np.arange(len(rows)), lengths)[order]

    def cosines(self, queries: pa.Table) -> np.ndarray:
        """Return a row of cosines for each of ``queries``."""
        lengths, term_ids, values = UnitVectors.of(queries)
        starts = np.searchsorted(self.term_ids, term_ids)
        sizes = np.searchsorted(self.term_ids, term_ids, side="right") - starts
        scores = np.empty((len(queries), len(self.rows)))
        ends = np.cumsum(lengths)
        for row, own in enumerate(map(slice, ends - lengths, ends)):
            places = np.repeat(
                starts[own] - np.cumsum(sizes[own]) + sizes[own], sizes[own]
            )
            places += np.arange(len(places))
            products = np.repeat(values[own], sizes[own]) * self.values[places]
            scores[row] = np.bincount(self.holders[places], products, len(self.rows))
        return np.minimum(scores, 1.0)


class ScoredRows(NamedTuple):
    """Some rows of a chunk whose scores are known already."""

    rows: pa.Table


class Tile(NamedTuple):
    """Some rows of ``few``, their ``places`` in it, and a chunk of ``many`` that they meet."""

    places: np.ndarray
    queries: pa.Table
    chunk: Chunk | Postings | ScoredRows

    def cosines(self) -> np.ndarray:
        """Return one row per query and one column per vector of the chunk."""
        panels = [
            self.chunk.cosines(panel) for panel in pieces(self.queries, PANEL_ROWS)
        ]
        return panels[0] if len(panels) == 1 else np.vstack(panels)


# A selector yields each tile with a matrix of the pairs to keep and matrices of values to report.
Selection = tuple[Tile, np.ndarray, dict[str, np.ndarray]]
Selector = Callable[[pa.Table, Iterable[pa.Table]], Iterator[Selection]]


def index_rows_by_label(rows: pa.Table) -> dict[str | None, np.ndarray]:
    """Return the positions of the rows that have or list each label; None stands for no labels."""
    if GROUP_COLUMN in rows.column_names:
        return group_indices_by_label(rows[GROUP_COLUMN].combine_chunks())
    if GROUPS_COLUMN not in rows.column_names:
        return {None: np.arange(len(rows))}
    listed = rows[GROUPS_COLUMN].combine_chunks()
    owners = listed.value_parent_indices().to_numpy()
    return {
        label: owners[places]
        for label, places in group_indices_by_label(listed.flatten()).items()
    }


def iter_tiles(
    few: pa.Table,
    many: Iterable[pa.Table],
    n_queries: int = PANEL_ROWS,
    layout: type = Chunk,
) -> Iterator[Tile]:
    """Cover the pairs that meet, which labels may limit, with tiles of up to ``n_queries`` rows."""
    if GROUPS_COLUMN in few.column_names:
        wanted, few = index_rows_by_label(few), few.drop_columns(GROUPS_COLUMN)
        meetings = (
            (wanted[label], _drop_groups_column(table).take(rows))
            for table in many
            for label, rows in index_rows_by_label(table).items()
            if label in wanted
        )
    else:
        meetings = ((np.arange(len(few)), table) for table in many)

    for places, table in meetings:
        for chunk in map(layout, pieces(table, CHUNK_ROWS)):
            for panel in pieces(places, n_queries):
                yield Tile(panel, few.take(panel), chunk)


def _drop_groups_column(rows: pa.Table) -> pa.Table:
    return (
        rows.drop_columns(GROUPS_COLUMN) if GROUPS_COLUMN in rows.column_names else rows
    )


def emit_pairs(
    few: pa.Table,
    many: Iterable[pa.Table],
    selector: Selector,
    few_columns: Sequence[str],
    many_columns: Sequence[str],
    with_contest: bool = False,
) -> Iterator[pa.Table]:
    """Turn the pairs that ``selector`` keeps into rows."""
    for tile, keep, values in selector(few, many):
        if not with_contest:
            values.pop(RANKING_GROUP_COLUMN, None)
        rows, columns = np.divmod(np.flatnonzero(keep), keep.shape[1])
        if len(rows):
            yield pa.table(
                {name: tile.queries[name].take(rows) for name in few_columns}
                | {name: tile.chunk.rows[name].take(columns) for name in many_columns}
                | {name: matrix[rows, columns] for name, matrix in values.items()}
            )


def emit_leaders(few, many, kernel, k: int) -> Iterator[pa.Table]:
    """Hold the pairs of ``kernel`` back, and drop those that ``k`` of their ``CONTEST`` beat.

    The output then follows the number of queries and not the length of ``many``. Ties that fill
    the memory are passed on early.
    """
    held, n_bytes = [], 0
    for pairs in kernel(few, many, with_contest=True):
        held.append(pairs)
        n_bytes += pairs.nbytes + TABLE_BYTES
        if n_bytes > MAX_BUFFER_BYTES:
            held = [_prune_to_top_k(pa.concat_tables(held), k)]
            n_bytes = held[0].nbytes
            if n_bytes > MAX_BUFFER_BYTES / 2:
                yield held.pop()
                n_bytes = 0
    if held:
        yield _prune_to_top_k(pa.concat_tables(held), k)


def _prune_to_top_k(pairs: pa.Table, k: int) -> pa.Table:
    scores = pairs["score"].to_numpy()
    contests = pairs[RANKING_GROUP_COLUMN].to_numpy()
    order = np.lexsort((-scores, contests))
    scores, contests = scores[order], contests[order]
    _, starts, sizes = np.unique(contests, return_index=True, return_counts=True)
    cuts = np.repeat(scores[starts + np.minimum(sizes, k) - 1], sizes)
    return pairs.take(order[scores > cuts - TIE_MARGIN])


class RunningTopK:
    """The ``k`` best scores that each query has seen so far."""

    def __init__(self, n_queries: int, k: int, margin: float = TIE_MARGIN):
        self.best = np.zeros((n_queries, k))
        self.margin = margin

    def admit(self, places: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Take in some queries' scores, and mark the positive ones that rank with the best."""
        k = self.best.shape[1]
        rising = scores.max(axis=1) > self.best[places, 0]
        seen = np.hstack([self.best[places[rising]], scores[rising]])
        seen.partition(-k)
        self.best[places[rising]] = seen[:, -k:]
        return scores > np.maximum(self.best[places, :1] - self.margin, 0)


def select_leaders(
    few,
    many,
    k: int,
    per: str | None = None,
    margin: float = TIE_MARGIN,
    layout: type = Chunk,
) -> Iterator[Selection]:
    """Keep what may be among a query's ``k`` best, separately for each value of ``per``."""
    cuts = defaultdict(lambda: RunningTopK(len(few), k, margin))
    numbers = {}
    for tile in iter_tiles(few, many, layout=layout):
        scores = tile.cosines()
        keep = np.empty(scores.shape, dtype=bool)
        offsets = np.zeros(scores.shape[1], np.int64)
        parts = (
            group_indices_by_label(tile.chunk.rows[per].combine_chunks())
            if per
            else {None: slice(None)}
        )
        for label, columns in parts.items():
            keep[:, columns] = cuts[label].admit(tile.places, scores[:, columns])
            offsets[columns] = len(few) * numbers.setdefault(label, len(numbers))
        contests = np.broadcast_to(
            tile.places[:, None] + (offsets if per else 0), scores.shape
        )
        yield tile, keep, {"score": scores, RANKING_GROUP_COLUMN: contests}


def select_first(
    few, many, k: int, tie_break: str, layout: type = Chunk
) -> Iterator[Selection]:
    """Keep what may be among a query's first ``k`` when ties go to the lowest ``tie_break``."""
    for tile, keep, values in select_leaders(few, many, k, layout=layout):
        crowded = np.flatnonzero(np.count_nonzero(keep, axis=1) > 2 * k)
        if len(crowded):
            by_name = np.argsort(tile.chunk.rows[tie_break].to_numpy())
            scores = values["score"][np.ix_(crowded, by_name)].round(SCORE_DECIMALS)
            beaten = by_name[np.argsort(-scores, axis=1, kind="stable")[:, k:]]
            keep[crowded[:, None], beaten] = False
        yield tile, keep, values


def select_blended_top_k(few, many, k: int, feed: pa.Table) -> Iterator[Selection]:
    """Keep, for each batch of ``feed``, the leaders by a mix of the cosine and the batch's own.

    A track is mixed batch by batch only if its best feed score lifts it to a query's lowest cut.
    """
    cuts = {
        batch_id: RunningTopK(len(few), k) for batch_id in feed["batch_id"].to_pylist()
    }
    for chunk, chunk_tiles in groupby(iter_tiles(few, many), attrgetter("chunk")):
        feed_scores = chunk.cosines(feed)
        best_of_feed = feed_scores.max(axis=0)
        for tile in chunk_tiles:
            scores = tile.cosines()
            share = tile.queries["profile_weight"].to_numpy()[:, None]
            lowest = np.min(
                [cut.best[tile.places, :1] for cut in cuts.values()], axis=0
            )
            may_lead = share * scores + (1 - share) * best_of_feed > lowest - TIE_MARGIN
            columns = np.flatnonzero(may_lead.any(axis=0))
            if not len(columns):
                continue
            scores = scores[:, columns]
            narrow = tile._replace(chunk=ScoredRows(chunk.rows.take(columns)))
            for turn, (batch_id, cut) in enumerate(cuts.items()):
                of_feed = feed_scores[turn, columns]
                blend = share * scores + (1 - share) * of_feed
                values = {
                    "batch_id": np.broadcast_to(batch_id, blend.shape),
                    "profile_score": scores,
                    "feed_score": np.broadcast_to(of_feed, blend.shape),
                    "score": blend,
                    RANKING_GROUP_COLUMN: np.broadcast_to(
                        turn * len(few) + tile.places[:, None], blend.shape
                    ),
                }
                yield narrow, cut.admit(tile.places, blend), values


def select_above(few, many) -> Iterator[Selection]:
    """Keep the positive pairs that reach their query's ``cut``."""
    for tile in iter_tiles(few, many):
        scores = tile.cosines()
        cuts = tile.queries["cut"].to_numpy()[:, None]
        yield tile, scores > np.maximum(cuts - TIE_MARGIN, 0), {"score": scores}


def select_all(few, many, count_shared: bool) -> Iterator[Selection]:
    """Keep every pair, and count the terms that both hold if asked to."""
    for tile in iter_tiles(few, many):
        values = {"score": tile.cosines()}
        if count_shared:
            values["shared_terms"] = tile.chunk.shared_terms(tile.queries)
        yield tile, np.ones(values["score"].shape, dtype=bool), values


def select_nearest(few, many, label: str) -> Iterator[Selection]:
    """Keep, for each vector of ``many``, the most similar of ``few``; the lowest label on a tie."""
    for tile in iter_tiles(few.sort_by(label), many, len(few)):
        scores = tile.cosines()
        nearest = scores.round(SCORE_DECIMALS).argmax(axis=0)
        yield tile, np.arange(len(scores))[:, None] == nearest, {"score": scores}


def select_until(
    few, many, min_count: int, min_size: int, layout: type = Chunk
) -> Iterator[Selection]:
    """Keep what may be among a query's best, of which it takes enough to meet both minimums."""
    cuts = np.zeros((len(few), 1))
    best = [np.empty((2, 0))] * len(few)
    for tile in iter_tiles(few, many, layout=layout):
        scores = tile.cosines()
        sizes = tile.chunk.rows["size"].to_numpy()
        for place, row in zip(tile.places, scores):
            rising = np.flatnonzero(row > cuts[place])
            if len(rising):
                seen = np.hstack([best[place], [row[rising], sizes[rising]]])
                seen = seen[:, np.argsort(-seen[0])]
                last = max(np.searchsorted(np.cumsum(seen[1]), min_size), min_count - 1)
                best[place] = seen[:, : last + 1].copy()
                cuts[place] = seen[0, last] if last < seen.shape[1] else 0
        yield tile, scores > np.maximum(cuts[tile.places] - TIE_MARGIN, 0), {
            "score": scores
        }


def find_nearest_centres_by_turn(
    vectors: pa.Table, centres: Iterable[pa.Table]
) -> list[np.ndarray]:
    """Return each vector's nearest ``cluster_id``, the lowest on a tie, for each ``turn``."""
    chunks = {
        label: [
            (places, Chunk(vectors.take(places))) for places in pieces(rows, CHUNK_ROWS)
        ]
        for label, rows in index_rows_by_label(vectors).items()
    }
    found = defaultdict(
        lambda: (np.full(len(vectors), -np.inf), np.full(len(vectors), "", object))
    )
    for block in centres:
        block, (best, nearest) = (
            block.sort_by("cluster_id"),
            found[block["turn"][0].as_py()],
        )
        for label, rows in index_rows_by_label(block).items():
            for panel in (
                map(block.take, pieces(rows, PANEL_ROWS)) if label in chunks else ()
            ):
                names = panel["cluster_id"].to_numpy()
                for places, chunk in chunks[label]:
                    scores = chunk.cosines(panel).round(SCORE_DECIMALS)
                    top = scores.max(axis=0)
                    name = names[scores.argmax(axis=0)]
                    wins = (top > best[places]) | (
                        (top == best[places]) & (name < nearest[places])
                    )
                    best[places[wins]], nearest[places[wins]] = top[wins], name[wins]
    return [found[turn][1] for turn in sorted(found)]


def assign_tracks(tracks: pa.Table, centres: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Add the ``cluster_id`` of each track's nearest centre."""
    yield tracks.append_column(
        "cluster_id", pa.array(find_nearest_centres_by_turn(tracks, centres)[-1])
    )


def tally_clusters(tracks, centres, totals: dict[str, str]) -> Iterator[pa.Table]:
    """Sum the unit vectors by their nearest centre of the last turn, and count those that moved."""
    nearest = find_nearest_centres_by_turn(tracks, centres)
    units = UnitVectors.of(tracks)
    columns = dict(zip(tracks.column_names, tracks.columns)) | {
        "cluster_id": nearest[-1],
        "size": np.ones(len(tracks), np.int64),
        "n_moved": (nearest[0] != nearest[-1]).astype(np.int64),
        "weights": pa.ListArray.from_arrays(
            np.append(0, np.cumsum(units.lengths)), units.values
        ),
    }
    yield sum_vectors(pa.table(columns), "cluster_id", totals)


def count_contexts(batches, reach: int) -> Iterator[pa.RecordBatch]:
    """Count the ``uses`` of each ``token``, and as ``weights`` the dimensions within ``reach``."""
    for texts in coalesce_batches(batches, CONTEXT_BYTES):
        listed = texts["tokens"].combine_chunks()
        text_of = listed.value_parent_indices().to_numpy()
        tokens = listed.flatten()
        tokens = tokens.dictionary_encode()
        owners = tokens.indices.to_numpy()
        dimensions = texts["dimensions"].combine_chunks().flatten().to_numpy()
        cells = []
        for step in range(1, reach + 1):
            first = np.flatnonzero(text_of[:-step] == text_of[step:])
            cells.append(_encode_cell_keys(owners[first], dimensions[first + step]))
            cells.append(_encode_cell_keys(owners[first + step], dimensions[first]))
        cells = np.concatenate(cells)
        cells, counts = np.unique(cells, return_counts=True)
        columns = {"token": tokens.dictionary, "uses": np.bincount(owners)}
        yield pa.record_batch(
            columns | _build_vector_columns(cells, counts, len(tokens.dictionary))
        )


def weigh_contexts(batches, expected: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Replace counts by the logarithms of their shares over the ``expected`` ones, if positive."""
    for batch in batches:
        term_ids, counts = (
            batch[name].flatten().to_numpy() for name in ("term_ids", "weights")
        )
        owners = np.repeat(
            np.arange(len(batch)), batch["term_ids"].value_lengths().to_numpy()
        )
        weights = np.log(
            counts / np.bincount(owners, counts)[owners] / expected[term_ids]
        )
        kept = weights > 0
        vectors = _build_vector_columns(
            _encode_cell_keys(owners, term_ids)[kept], weights[kept], len(batch)
        )
        norms = np.sqrt(np.bincount(owners[kept], weights[kept] ** 2, len(batch)))
        columns = {"token": batch["token"], "uses": batch["uses"]}
        yield pa.record_batch(columns | vectors | {"norm": norms})


def sum_vectors(rows: pa.Table, key: str, totals: dict[str, str]) -> pa.Table:
    """Add up the vectors of each ``key``, in the order in which the keys first come.

    ``totals`` names Arrow's aggregate for each further column.
    """
    keys = rows[key].combine_chunks().dictionary_encode()
    term_ids = rows["term_ids"].combine_chunks()
    owners = np.repeat(keys.indices.to_numpy(), term_ids.value_lengths().to_numpy())
    cells, places = np.unique(
        _encode_cell_keys(owners, term_ids.flatten().to_numpy()), return_inverse=True
    )
    sums = np.bincount(places, rows["weights"].combine_chunks().flatten().to_numpy())
    others = rows.select(list(totals)).append_column(key, keys.indices)
    others = (
        others.group_by(key, use_threads=False)
        .aggregate(list(totals.items()))
        .sort_by(key)
    )
    columns = {name: others[f"{name}_{how}"] for name, how in totals.items()}
    return pa.table(
        {key: keys.dictionary}
        | columns
        | _build_vector_columns(cells, sums, len(others))
    )


def sum_sorted(batches, key: str, totals: dict[str, str], schema: pa.Schema):
    """Do ``sum_vectors`` for a partition that is sorted by ``key``, a piece at a time."""
    last = schema.empty_table()
    for batch in batches:
        rows = pa.concat_tables([last, pa.Table.from_batches([batch]).cast(schema)])
        sums = sum_vectors(rows, key, totals).cast(schema)
        yield from sums[:-1].to_batches()
        last = sums[-1:]
    yield from last.to_batches()


def _encode_cell_keys(owners: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
    return (owners.astype(np.int64) << 32) + term_ids


def _build_vector_columns(
    cells: np.ndarray, weights: np.ndarray, n_rows: int
) -> dict[str, pa.Array]:
    """Turn sorted ``_cells`` and their weights into one sparse vector for each owner."""
    offsets = np.searchsorted(cells, np.arange(n_rows + 1) << 32)
    return {
        "term_ids": pa.ListArray.from_arrays(offsets, cells.astype(np.int32)),
        "weights": pa.ListArray.from_arrays(offsets, weights.astype(float)),
    }


def count_levels(few, many, keys: Sequence[str]) -> Iterator[pa.Table]:
    """Return each query's ``count`` of scores at each ``level``."""
    counts = np.zeros((len(few), SCORE_LEVELS + 1), np.int64)
    for tile in iter_tiles(few, many):
        for place, levels in zip(
            tile.places, (tile.cosines() * SCORE_LEVELS).astype(int)
        ):
            counts[place] += np.bincount(levels, minlength=SCORE_LEVELS + 1)
    places, levels = np.nonzero(counts)
    columns = {name: few[name].take(places) for name in keys}
    yield pa.table(columns | {"level": levels, "count": counts[places, levels]})


class Spread(NamedTuple):
    """A mergeable summary of scores: ``points`` are sorted, and each stands for an equal share."""

    n_tracks: int
    n_positive: int
    max_score: float
    points: np.ndarray

    @classmethod
    def of(cls, scores: np.ndarray) -> "Spread":
        """Summarise the scores themselves."""
        middles = (np.arange(SUMMARY_POINTS) + 0.5) / SUMMARY_POINTS
        points = np.sort(scores)[(middles * len(scores)).astype(int)]
        return cls(len(scores), np.count_nonzero(scores), scores.max(), points)

    @classmethod
    def merged(cls, spreads: Iterable["Spread"]) -> "Spread":
        """Unite summaries. This moves a rank by at most the share of one point."""
        n_tracks, n_positive, max_scores, points = zip(*spreads)
        points = np.concatenate(points)
        order = np.argsort(points)
        reached = np.cumsum(np.repeat(n_tracks, SUMMARY_POINTS)[order])
        middles = (np.arange(SUMMARY_POINTS) + 0.5) * sum(n_tracks)
        kept = points[order[np.searchsorted(reached, middles)]]
        return cls(sum(n_tracks), sum(n_positive), max(max_scores), kept)


def summarise_scores(few, many, keys: Sequence[str]) -> Iterator[pa.Table]:
    """Return a ``Spread`` for each query and every ``TILES_PER_SUMMARY`` of its tiles."""
    held = defaultdict(list)

    def flush(places):
        return _build_spread_table(
            few.take(places), keys, [Spread.merged(held.pop(p)) for p in places]
        )

    for tile in iter_tiles(few, many):
        for place, scores in zip(tile.places, tile.cosines()):
            held[place].append(Spread.of(scores))
        if len(held[tile.places[0]]) == TILES_PER_SUMMARY:
            yield flush(tile.places)
    if held:
        yield flush(list(held))


def make_spread_merger(keys: Sequence[str]):
    """Return a function that merges one group's rows of ``summarise_scores`` into one."""

    def merge(rows):
        parts = zip(*[rows[name].to_numpy() for name in Spread._fields])
        return _build_spread_table(rows[:1], keys, [Spread.merged(parts)]).cast(
            rows.schema
        )

    return merge


def _build_spread_table(
    queries: pa.Table, keys: Sequence[str], spreads: list[Spread]
) -> pa.Table:
    fields = dict(zip(Spread._fields, map(list, zip(*spreads))))
    return pa.table({name: queries[name] for name in keys} | fields)


class TopicMixtures:
    """The ``shares`` of the topics in some texts, and the part of each word that each explains."""

    def __init__(self, term_ids: pa.Array, tfs: pa.Array, model: np.ndarray):
        lengths = term_ids.value_lengths().to_numpy()
        self.term_ids = term_ids.flatten().to_numpy()
        # A refrain repeats its words without making them more topical, so counts are damped.
        damped = np.sqrt(tfs.flatten().to_numpy())
        in_topics = model[self.term_ids]
        self.shares = np.full((len(lengths), model.shape[1]), 1 / model.shape[1])
        for _ in range(MIXTURE_STEPS):
            self.parts = np.repeat(self.shares, lengths, axis=0) * in_topics
            chances = self.parts.sum(axis=1)
            self.parts *= (damped / chances)[:, None]
            self.shares = (
                np.add.reduceat(self.parts, np.cumsum(lengths) - lengths) + TOPIC_PRIOR
            )
            self.shares /= self.shares.sum(axis=1, keepdims=True)
        self.fits = damped * np.log(chances)


def tally_topics(batches, model: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Return, by term, a task's expected ``counts`` in each topic and its log-likelihood."""
    counts = np.zeros(model.shape)
    fits = np.zeros(len(model))
    for texts in chain.from_iterable(pieces(batch, PANEL_ROWS) for batch in batches):
        mixtures = TopicMixtures(texts["term_ids"], texts["tfs"], model)
        np.add.at(counts, mixtures.term_ids, mixtures.parts)
        np.add.at(fits, mixtures.term_ids, mixtures.fits)
    term_ids = np.arange(len(model), dtype=np.int32)
    yield pa.record_batch({"term_id": term_ids, "counts": list(counts), "fit": fits})


def make_topic_inference_fn(model: np.ndarray):
    """Return a function from texts' ``term_ids`` and ``tfs`` to their shares of the topics."""

    def infer(term_ids, tfs):
        panels = zip(pieces(term_ids, PANEL_ROWS), pieces(tfs, PANEL_ROWS))
        return pa.array(
            [
                shares
                for panel in panels
                for shares in TopicMixtures(*panel, model).shares
            ]
        )

    return infer


def make_mmr_selector(k: int, relevance: float, novelty: float, columns: Sequence[str]):
    """Return a function that picks from one group's candidates by maximal marginal relevance."""

    def pick(candidates):
        candidates = candidates.sort_by("track_id")
        cosines = Chunk(candidates).cosines(candidates)
        scores = candidates["score"].to_numpy()
        likeness = np.zeros(len(scores))
        picks = []
        likeness_when_picked = []
        while len(picks) < min(k, len(scores)):
            value = (relevance * scores - novelty * likeness).round(SCORE_DECIMALS)
            value[picks] = -np.inf
            best = int(value.argmax())
            picks.append(best)
            likeness_when_picked.append(likeness[best])
            likeness = np.maximum(likeness, cosines[best])
        return (
            candidates.take(picks)
            .append_column("position", pa.array(range(1, len(picks) + 1), pa.int32()))
            .append_column("likeness", pa.array(likeness_when_picked, pa.float64()))
            .select(columns)
        )

    return pick


def count_forms(
    few: pa.Table, many: Iterable[pa.Table], columns: Sequence[str]
) -> Iterator[pa.Table]:
    """Pair ``columns`` of each row of ``many`` with the terms whose ``forms`` are in ``tokens``."""
    forms = few["forms"].combine_chunks()
    term_of = forms.value_parent_indices()
    for texts in many:
        tokens = texts["tokens"].combine_chunks()
        found = term_of.take(pc.index_in(tokens.flatten(), forms.flatten()))
        owners = tokens.value_parent_indices().filter(found.is_valid()).to_numpy()
        cells, tfs = np.unique(
            _encode_cell_keys(owners, found.drop_null().to_numpy()), return_counts=True
        )
        yield pa.table(
            {name: texts[name].take(cells >> 32) for name in columns}
            | {
                name: few[name].take(cells.astype(np.int32))
                for name in ("term", "term_id")
            }
            | {"tf": tfs}
        )


def find_words(
    few: pa.Table, many: Iterable[pa.Table], columns: Sequence[str]
) -> Iterator[pa.Table]:
    """Pair ``columns`` of each row of ``many`` with every ``word`` of ``few`` in its ``text``."""
    words = few["word"].to_pylist()
    word_lengths = np.array([len(word) for word in words])
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for row, word in enumerate(words):
        automaton.add_word(word, row)
    automaton.make_automaton()

    for chunk in chain.from_iterable(pieces(table, CHUNK_ROWS) for table in many):
        # The texts are scanned as one, and matches that begin in an earlier text are dropped.
        texts = chunk["text"].to_pylist()
        starts = np.cumsum([0, *map(len, texts)])
        matches = np.fromiter(
            chain.from_iterable(automaton.iter("".join(texts))), np.int64
        )
        last_places, word_rows = matches.reshape(-1, 2).T
        text_rows = np.searchsorted(starts, last_places, side="right") - 1
        inside = last_places - word_lengths[word_rows] + 1 >= starts[text_rows]
        pairs = (
            pa.array((text_rows * len(words) + word_rows)[inside]).unique().to_numpy()
        )
        text_rows, word_rows = np.divmod(pairs, len(words))
        found = {name: chunk[name].take(text_rows) for name in columns}
        yield pa.table(found | {"word": few["word"].take(word_rows)})
