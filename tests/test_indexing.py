import math
from dataclasses import replace

import pytest

from lyrictide.jobs import indexing
from lyrictide.sources.index_inputs import IndexInputs
from lyrictide.sources.stores import IndexStore
from lyrictide.sources.tables import Tables
from lyrictide.sources.text_files import create_lines_df, read_lines
from tests import example
from tests.support import assert_same_rows, create_df, collect_sorted_tuples

COLUMNS = ["track_id", "artist", "title", "term_ids", "weights", "norm"]
EXAMPLE_TRACKS = [
    ("TRA", "Artist A", "Title A", [0, 2], [1.0, 0.7], math.hypot(1, 0.7)),
    ("TRB", "Artist B", "Title B", [1, 2], [2.0, 1.0], math.hypot(2, 1)),
    ("TRC", "Artist C", "Title C", [0, 3], [0.7, 2.0], math.hypot(0.7, 2)),
    ("TRD", "Artist D", "Title D", [0, 2], [1.0, 0.7], math.hypot(1, 0.7)),
]


def test_example_index_matches_hand_computed_weights(example_index):
    assert_same_rows(example_index.tracks.select(*COLUMNS), EXAMPLE_TRACKS)
    terms_df = example_index.vocabulary.terms.select("term_id", "display")
    assert collect_sorted_tuples(terms_df) == list(
        enumerate(["love", "dance", "night", "food"])
    )


def test_rebuild_with_different_line_endings_produces_same_index(spark, tmp_path):
    index_dir = str(tmp_path / "index")
    indexes = [
        indexing.build_index(
            IndexInputs.from_files(
                spark, **example.write_as_files(tmp_path, line_ending)
            ),
            index_dir,
        )
        for line_ending in ("\r\n", "\n")
    ]
    for index in [*indexes, IndexStore(spark, index_dir).load()]:
        assert_same_rows(index.tracks.select(*COLUMNS), EXAMPLE_TRACKS)


def test_failed_build_keeps_previous_index_active(spark, example_index, tmp_path):
    def fail(_vocabulary):
        raise RuntimeError("made-up failure")

    store = IndexStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.load()
    store.save(example_index.vocabulary.header, lambda _: example_index.tracks)
    with pytest.raises(RuntimeError):
        store.save(example_index.vocabulary.header.limit(1), fail)
    assert store.load().vocabulary.width == 4


def test_derived_files_can_be_reused_in_later_build(spark, tiny_dir, tmp_path):
    inputs = IndexInputs.from_tables(Tables(spark, tiny_dir), derive=True)
    initial_index = indexing.build_index(inputs, str(tmp_path))
    store = IndexStore(spark, str(tmp_path))
    rebuild_inputs = replace(
        inputs,
        exclusions=read_lines(spark, store.derived_exclusions.path(0)),
        idf=read_lines(spark, store.derived_idf.path(0)),
    )
    assert rebuild_inputs.exclusions.count() > 0
    assert_same_rows(
        indexing.build_index(rebuild_inputs, str(tmp_path)).tracks, initial_index.tracks
    )


def test_upsert_replaces_entire_vectors_and_is_idempotent(
    spark, example_index, tmp_path
):
    store = IndexStore(spark, str(tmp_path))
    store.save(example_index.vocabulary.header, lambda _: example_index.tracks)
    update_lines = [
        "TRA,1,8:1",
        "TRB,1,1:5",
        "TRC,1,2:0",
        "TRE,1,2:3",
        "TRZ,1,2:1",
        "TUNNAMED,1,2:1",
    ]
    file_contents = (update_lines, example.METADATA_LINES, example.EXCLUSIONS)
    input_dfs = [create_lines_df(spark, lines) for lines in file_contents]
    expected = [
        ("TRA", "Artist A", "Title A", [3], [2.0], 2.0),
        *EXAMPLE_TRACKS[2:],
        ("TRE", "Artist E", "Title E", [0], [1.0], 1.0),
    ]

    outcomes_df = indexing.upsert_index(*input_dfs, str(tmp_path)).select(
        "track_id", "outcome"
    )
    assert dict(collect_sorted_tuples(outcomes_df)) == {
        "TRA": "replaced",
        "TRB": "removed",
        "TRC": "kept",
        "TRD": "kept",
        "TRE": "inserted",
    }
    assert_same_rows(store.load().tracks.select(*COLUMNS), expected)
    indexing.upsert_index(*input_dfs, str(tmp_path))
    assert_same_rows(store.load().tracks.select(*COLUMNS), expected)


def test_cap_keeps_complete_tracks_with_lowest_ids(spark, example_index_dir):
    capped_index = IndexStore(spark, example_index_dir).load(max_tracks=3)
    assert_same_rows(capped_index.tracks.select(*COLUMNS), EXAMPLE_TRACKS[:3])


@pytest.mark.parametrize("cap", [0, 700, 4_999, 5_000])
def test_cap_is_exact_despite_approximate_initial_cutoff(spark, example_index, cap):
    track_ids = [f"T{n * 7_919 % 5_000}é" for n in range(5_000)]
    tracks_df = create_df(spark, zip(track_ids), "track_id string").repartition(5)
    capped_index = replace(example_index, tracks=tracks_df).capped(cap)
    assert collect_sorted_tuples(capped_index.tracks) == [*zip(sorted(track_ids)[:cap])]


def test_index_from_exported_catalog_matches_index_from_texts(spark, tmp_path):
    texts = ["Dancing\nand dances, the night", "the NIGHT nights", "food night"]
    texts += [None, "42", "zebra"]
    documents_df = create_df(
        spark, enumerate(texts, start=-1), "documents"
    ).repartition(3)
    stop_words_df = create_lines_df(spark, ["the"])
    catalog_dir, display_dir = indexing.export_catalog(
        documents_df, str(tmp_path), n_terms=5
    )

    catalog_lines_df = read_lines(spark, catalog_dir)
    header, *track_lines = [
        line for _, _, line in collect_sorted_tuples(catalog_lines_df)
    ]
    assert header == "%night,danc,the,and,food"
    assert sorted(track_lines) == [
        "T-1,-1,1:1,2:2,3:1,4:1",
        "T0,0,1:2,3:1",
        "T1,1,1:1,5:1",
    ]

    metadata_df = create_lines_df(
        spark, [f"T{n}<SEP>s<SEP>a<SEP>t" for n in (-1, 0, 1)]
    )
    inputs = IndexInputs(
        catalog_lines_df, read_lines(spark, display_dir), stop_words_df, metadata_df
    )
    index_from_files = indexing.build_index(inputs, str(tmp_path / "files"))
    index_from_texts = indexing.build_index_from_texts(
        documents_df, stop_words_df, str(tmp_path / "texts"), 5
    )
    metadata_cols = ("artist", "title")
    assert_same_rows(
        index_from_texts.tracks.drop(*metadata_cols),
        index_from_files.tracks.drop(*metadata_cols),
    )
    assert_same_rows(
        index_from_texts.vocabulary.header, index_from_files.vocabulary.header
    )
