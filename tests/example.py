"""A synthetic catalog and feed, small enough to verify results by hand."""

from tests.support import at, make_message_payload, numbered, write_tables

HEADER_TERMS = ["i", "love", "the", "danc", "2", "night", "café", "food"]
FIRST_FILE_LINES = [
    "# part 1",
    "%" + ",".join(HEADER_TERMS),
    "TRA,1,1:9,2:4,6:2",
    "TRB,2,4:3,6:3",
]
SECOND_FILE_LINES = [
    "# part 2",
    "TRC,3,2:1,8:2",
    "TRD,4,2:2,6:1",
    "TRX,5,1:3,3:1",
    "TRZ,6,2:1",
]
DISPLAY_LINES = [
    f"{term}<SEP>{'dance' if term == 'danc' else term}" for term in HEADER_TERMS
]
METADATA_LINES = [f"TR{c}<SEP>SO{c}<SEP>Artist {c}<SEP>Title {c}" for c in "ABCDEXZ"]
STOP_WORDS = ["i", "the", "it"]
EXCLUSIONS = ["TRZ"]
IDF = ["1.0", "2.0", "1.0", "2e0"]
PAYLOADS = [
    make_message_payload("I love dancing http://t.example/x"),
    make_message_payload("Love the night, LOVE it!"),
    make_message_payload("food #love"),
    '{"limit":{"track":1}}',
    make_message_payload("public transport"),
]


def write_as_tables(output_dir, **overrides):
    """Write the example data as input tables. ``overrides`` replaces or adds tables by name."""
    catalog = [
        (line_no, 1 if idx < len(FIRST_FILE_LINES) else 2, line)
        for idx, (line_no, line) in enumerate(
            numbered(FIRST_FILE_LINES + SECOND_FILE_LINES)
        )
    ]
    tables = {
        "catalog_lines": catalog,
        "display_lines": numbered(DISPLAY_LINES),
        "metadata_lines": numbered(METADATA_LINES),
        "stopword_lines": numbered(STOP_WORDS),
        "exclusion_lines": numbered(EXCLUSIONS),
        "idf_lines": numbered(IDF),
        "feed_records": [
            (seq, at(seq), 1, payload) for seq, payload in numbered(PAYLOADS)
        ],
    }
    return write_tables(output_dir, **tables | overrides)


def write_as_files(output_dir, line_ending="\n"):
    """Write the index inputs as text files and return their paths for ``from_files``."""

    def write_lines(name, lines):
        (output_dir / name).write_bytes(line_ending.join(lines).encode())
        return str(output_dir / name)

    return {
        "catalog": [
            write_lines("z_first.txt", FIRST_FILE_LINES),
            write_lines("a_second.txt", SECOND_FILE_LINES),
        ],
        "display": write_lines("display.txt", DISPLAY_LINES),
        "metadata": write_lines("metadata.txt", METADATA_LINES),
        "stopwords": write_lines("stop_words.txt", STOP_WORDS),
        "exclusions": write_lines("exclusions.txt", EXCLUSIONS),
        "idf": write_lines("idf.txt", IDF),
    }
