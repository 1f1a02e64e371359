"""Tests for parsing the index input files. All malformed lines are synthetic."""

from lyrictide.operators import catalog
from lyrictide.operators.vocabulary import build_catalog_header, parse_idf_lines
from tests.support import create_df, numbered, collect_sorted_tuples


def lines(spark, raw_lines):
    return create_df(spark, numbered(raw_lines)[::-1], "idf_lines")


def test_track_line_validation_reports_first_error(spark):
    long_line = "T,1," + ",".join(f"{index}:1" for index in range(1, 20_001))
    expected = {
        "TA,1,2:1,1:999999999": None,
        "TA,": None,
        "T:1,2:x,007:01": None,
        long_line: None,
        "TA": "too_few_fields",
        "TA,1,": "bad_pair",
        "TA,1,0:0,2:": "bad_pair",
        "TA,1, 2:1": "bad_pair",
        "TA,1,2:1234567890": "bad_pair",
        "TA,1,٢:1": "bad_pair",
        "TA,1,0:0": "index_out_of_range",
        "TA,1,20001:1": "index_out_of_range",
        "TA,1,2:1,2:00": "zero_count",
        "TA,1,2:1,02:1": "repeated_index",
    }
    raw_lines = [line + "\r" for line in expected] + [
        "ta,1,2:1",
        " TA,1,2:1",
        "# TA",
        "",
    ]
    validated_df = catalog.validate_track_lines(
        lines(spark, raw_lines), header_length=20_000
    )
    assert (
        dict(collect_sorted_tuples(validated_df.select("line_text", "fault")))
        == expected
    )


def test_keeps_latest_valid_line_per_track_even_without_term_counts(
    spark, example_index
):
    raw_lines = [
        "TA,1,2:1",
        "TB,1,2:1",
        "TC,1,2:1",
        "TA,1,6:2,4:3",
        "TA,1,2:0",
        "TB,1",
        "TD,1,2:5",
    ]
    tracks_df = catalog.get_latest_tracks(
        lines(spark, raw_lines), example_index.vocabulary
    )
    tracks_df = catalog.drop_excluded(
        tracks_df, lines(spark, ["TC\r", "TC", "td", "TD "])
    )
    counts_df = catalog.track_term_counts(tracks_df, example_index.vocabulary)
    assert collect_sorted_tuples(counts_df) == [
        ("TA", 1, 3),
        ("TA", 2, 2),
        ("TD", 0, 5),
    ]


def test_metadata_requires_four_fields_and_keeps_extra_delimiters_in_track_id(spark):
    raw_lines = [
        "a<SEP>b<SEP>c<SEP>d<SEP>e",
        "T1<SEP>s<SEP>Old<SEP>Old",
        "T1<SEP>s<SEP> <SEP>Né w \r",
        "T1<SEP>s<SEP>Newer<SEP>\r",
        "T2<SEP><SEP>x<SEP>y",
        "T3<SEP>x<SEP>y",
    ]
    expected = [("T1", " ", "Né w "), ("a<SEP>b", "d", "e")]
    assert (
        collect_sorted_tuples(catalog.track_metadata(lines(spark, raw_lines)))
        == expected
    )


def test_uses_only_first_header_and_stems_stop_words(spark):
    header_df = lines(spark, ["# note", "%veri,rock-n,4u,don't,lost,été,b\r", "%other"])
    display_lines = [
        f"{term}<SEP>{term}" for term in ("veri", "rock-n", "4u", "don't", "été", "b")
    ]
    display_lines += ["b<SEP>c<SEP>d\r", "b<SEP>", "<SEP>lost", "lost", "Lost<SEP>lost"]
    pruned_df = build_catalog_header(
        header_df, lines(spark, display_lines), lines(spark, ["very\r", "very", ""])
    )
    assert collect_sorted_tuples(
        pruned_df.select("source_term_id", "term_id", "display", "pruned_as")
    ) == [
        (1, None, "veri", "stop_word"),
        (2, 0, "rock-n", None),
        (3, None, "4u", "not_plain_letters"),
        (4, 1, "don't", None),
        (5, None, None, "no_display_word"),
        (6, None, "été", "not_plain_letters"),
        (7, 2, "c<SEP>d", None),
    ]


def test_malformed_idf_line_yields_null_and_preserves_position(spark):
    idf_df = parse_idf_lines(
        lines(spark, ["1.5\r", "", "5.46e+00", "2d", "NaN", " 0 "])
    )
    assert collect_sorted_tuples(idf_df) == list(
        enumerate([1.5, None, 5.46, None, None, 0.0])
    )
