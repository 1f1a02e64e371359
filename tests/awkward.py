"""The smallest dataset, extended with synthetic edge-case rows for the tests."""

import json
from datetime import timedelta

import pyarrow.parquet as pq

from lyrictide.sources.tables import SCHEMAS
from tests.support import (
    create_arrow_table,
    make_message_payload,
    collect_sorted_tuples,
    write_tables,
)

SKEWED_AUTHOR_ID = -7

# Duplicates of one track, with ids that sort differently by code point and by UTF-16 code unit.
DUPLICATE_TRACK_IDS = ["T", "T😋", "Tｚ", "T 0", *[f"TCOPY{n}" for n in range(36)]]


def write_edge_case_tables(folder, source_dir):
    tables = {
        name: collect_sorted_tuples(
            pq.read_table(
                f"{source_dir}/{name}.parquet", columns=_get_column_names(name)
            )
        )
        for name in SCHEMAS
    }
    start = min(row[1] for row in tables["feed_records"])
    edge_cases = {
        **_make_feed_rows(start),
        **_make_catalog_rows(),
        **_make_listener_rows(start),
    }
    return write_tables(
        folder, **{name: tables[name] + edge_cases.get(name, []) for name in tables}
    )


def _get_column_names(table_name):
    return create_arrow_table([], table_name).column_names


def _make_feed_rows(start):
    boundary_point = {"type": "Point", "coordinates": [-125, 49.59]}
    payloads = [
        make_message_payload("love food " * 3_000, id=2**63 - 1, lang=""),
        make_message_payload(
            "LOVE\tsport\nshopping ''s ' - \0 http", id=2**63 - 1, lang="unknown"
        ),
        make_message_payload("", id=None, coordinates=boundary_point),
        make_message_payload(
            "gloves İstanbul K",
            coordinates=boundary_point,
            created_at="2024-02-30T00:00:00Z",
        ),
        json.dumps({"coordinates": boundary_point, "quoted": {"text": "love"}}),
        f" \t{make_message_payload('loved', lang='EN')} ",
        make_message_payload("love") + "x",
        '{"te\\u0078t":"\\u0066ood"}',
        " ",
        "[]",
    ]
    rows = [
        (-1 - n, start, SKEWED_AUTHOR_ID if n % 2 else None, p)
        for n, p in enumerate(payloads)
    ]
    duplicate_payload = make_message_payload(
        "shop love shop", id=1, lang="en", coordinates=boundary_point
    )
    rows += [
        (2**62 + n, start + timedelta(seconds=n), SKEWED_AUTHOR_ID, duplicate_payload)
        for n in range(1_000)
    ]
    rows += [(2**63 - 2, start + timedelta(days=2), 1, make_message_payload("love"))]
    rows += [
        (
            2**63 - 3,
            start + timedelta(days=3, minutes=-9),
            -1,
            make_message_payload("loving the food"),
        )
    ]
    rows += [(2**63 - 1, start + timedelta(days=3), 1, "")]
    documents = [
        (-1, None),
        (-2, ""),
        (-3, "''s\vDying\fskies\r\n"),
        (2**63 - 1, "the " * 9_000),
    ]
    return {"feed_records": rows, "documents": documents}


def _make_catalog_rows():
    common_terms = ",".join(f"{index}:1" for index in range(900, 0, -2))
    lines = [f"{track},,{common_terms}\r" for track in DUPLICATE_TRACK_IDS]
    lines += [
        "TBIG,1,300:999999999,301:1",
        "TBAD,1,300:1,",
        "TBAD",
        "%late,header",
        "\r",
    ]
    metadata = [
        f"{track}<SEP>s<SEP> <SEP>Title {track}"
        for track in [*DUPLICATE_TRACK_IDS, "TBIG"]
    ]
    metadata += ["TBIG<SEP>s<SEP>a<SEP><SEP>", "<SEP>" * 7, "<SEP>" * 6]
    tags = [("", ""), ("en", None), ("unknown", "a/b"), ("EN", "rock")]
    return {
        "catalog_lines": [(2**62 + n, 2, line) for n, line in enumerate(lines)],
        "metadata_lines": list(enumerate(metadata, start=2**62)),
        "exclusion_lines": [(-1, ""), (-2, "TCOPY1\r"), (-3, "TCOPY2 ")],
        "track_tags": [
            (-1 - n, track, *tags[n % 4]) for n, track in enumerate(DUPLICATE_TRACK_IDS)
        ],
    }


def _make_listener_rows(start):
    words = [" ", "\t", "\0", "İ", "love " * 50, ".*", "e", "love"]
    weights = [float("nan"), float("inf"), -0.0, 1.0, None, -1.0, 1e-12, 0.5]
    listeners = [
        (-1 - n, *preference) for n, preference in enumerate(zip(words, weights))
    ]
    timestamps = [start + timedelta(days=days) for days in (-400, 1, 400)]
    return {
        "listeners": listeners,
        "user_contacts": [(user, SKEWED_AUTHOR_ID) for user, _, _ in listeners[::2]]
        * 2,
        "theme_requests": [
            (-1 - n, ts, None, "Love") for n, ts in enumerate(timestamps)
        ]
        * 2,
    }
