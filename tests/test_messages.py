import json

import pytest
from pyspark.sql import functions as F

from lyrictide.functions.payloads import parse_utc_timestamp
from lyrictide.functions.themes import all_themes
from lyrictide.operators.messages import (
    decode,
    route_themes,
    with_batch_id,
    with_region,
    filter_by_area,
)
from tests.brute_force import reference_decode
from tests.support import (
    FIRST_BATCH_ID,
    at,
    create_df,
    make_message_payload,
    session_settings,
    collect_sorted_tuples,
)


def create_payload_df(spark, payloads):
    return create_df(spark, [(payload,) for payload in payloads], "payload string")


def test_decode_accepts_only_a_single_complete_json_object(spark):
    # The malformed payloads are synthetic.
    valid = make_message_payload(
        'a "b"\n😋', id=2**63 - 1, quoted={"text": "inner", "tags": [1, {"x": None}]}
    )
    suffixes = [
        " \n",
        " x",
        "}",
        "]",
        valid,
        f",{valid}",
        ',"z":{}',
        ',{"_seal":1}]}',
        '],"z":[{}',
    ]
    payloads = {valid[:end] for end in range(len(valid) + 1)} | {
        valid + suffix for suffix in suffixes
    }
    payloads |= {valid[:i] + valid[i + 1 :] for i in range(30, len(valid))}
    payloads |= {
        None,
        "  ",
        "null",
        "5",
        '"x"',
        "[]",
        f"[{valid}]",
        "{}",
        f"\t {valid}",
    }
    payloads |= {"timed out"}
    payloads |= {
        '{"text":null}',
        '{"text":""}',
        '{"Text":"a"}',
        '{"quoted":{"text":"a"}}',
    }
    payloads |= {
        "{'text':'a'}",
        '{"text":"a",}',
        '{"text":"a","x":NaN}',
        '{"text":"a\\x"}',
    }
    payloads |= {
        '{"text":"a\tb"}',
        '{"text":"a","corrupt":"no"}',
        '{"text":"a","seal":[1]}',
    }
    payloads |= {'],"items":[{"text":"love"}', '{"text":"a"}],"items":[{"text":"b"}'}
    payloads |= {
        '{"text":"a"},{"seal":"0"}]',
        '{"text":"a"},{"x":[0',
        '{"text":"a"},{"seal":"',
    }
    decoded = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(decode(create_payload_df(spark, payloads)))
    }
    assert decoded == {payload: reference_decode(payload) for payload in payloads}


def test_message_ids_preserve_64_bit_precision(spark):
    ids = [2**63 - 1, 2**63 - 2, -(2**63)]
    decoded = decode(
        create_payload_df(spark, [make_message_payload("", id=value) for value in ids]),
        "id",
    )
    assert collect_sorted_tuples(decoded.select("id")) == [
        (value,) for value in sorted(ids)
    ]


def test_themes_match_case_sensitive_substrings_of_raw_text(spark):
    expected = {
        "glove transport": ["all", "love", "sport"],
        "Love loving": ["all"],
        "http://x.example/food food": ["all", "food"],
        "": ["all"],
    }
    exploded = route_themes(
        create_df(spark, [(text,) for text in expected], "text string")
    )
    pairs = [(text, theme) for text, themes in expected.items() for theme in themes]
    assert collect_sorted_tuples(exploded) == sorted(pairs)


@pytest.mark.parametrize("words", [["all"], ["love", "love"], [""]])
def test_rejects_theme_words_that_would_double_count(words):
    with pytest.raises(ValueError, match="distinct"):
        all_themes(words)


def test_area_filter_is_inclusive_and_requires_exactly_two_coordinates(spark):
    inside = {
        (-125, 24.94): (-130, 20),
        (-66.93, 49.59): (-70, 40),
        (-80, 30): (-80, 30),
    }
    outside = [
        (-125.01, 30),
        (-80, 49.6),
        (30, -80),
        (),
        (-80,),
        (-80, 30, 5),
        (-80, None),
        None,
    ]
    points = [*inside, *outside]
    payloads = [json.dumps({"coordinates": {"coordinates": point}}) for point in points]
    located = with_region(
        filter_by_area(decode(create_payload_df(spark, payloads), "coordinates"))
    )
    assert collect_sorted_tuples(located.select("west", "south")) == sorted(
        inside.values()
    )


def test_timestamp_handling_is_strict_and_independent_of_session_time_zone(spark):
    expected = {
        "2024-03-10T02:30:00Z": 1710037800,
        "2024-02-30T00:00:00Z": None,
        "0000-00-00T00:00:00Z": None,
        "2024-03-10T24:00:00Z": None,
        "2024-03-10T02:30:00": None,
        "2024-03-10T02:30:00Z\n": None,
        "2024-3-10T02:30:00Z": None,
    }
    arrivals = [(at(seconds),) for seconds in (-0.001, 0, 239.999, 240)]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        texts = create_df(spark, [(text,) for text in expected], "text string")
        assert (
            dict(
                collect_sorted_tuples(
                    texts.select(
                        "text", F.unix_seconds(parse_utc_timestamp(texts.text))
                    )
                )
            )
            == expected
        )
        batches = with_batch_id(create_df(spark, arrivals, "arrived_at timestamp"))
        assert collect_sorted_tuples(
            batches.select(F.col("batch_id") - FIRST_BATCH_ID)
        ) == [(-1,), (0,), (0,), (1,)]
