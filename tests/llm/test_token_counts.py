from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers.models import WordPiece

from lyrictide.llm.token_counts import (
    WORD_START,
    build_automaton,
    count_pieces,
    count_tokens,
    wordpiece_vocabulary,
)
from tests.llm import brute_force
from tests.llm.corpus import documents, collect_in_input_order, make_edge_case_rows

PIECES = st.tuples(st.sampled_from(["", WORD_START]), st.text("abc", max_size=5)).map(
    "".join
)


@settings(max_examples=500, deadline=None)
@given(
    st.sets(PIECES, min_size=5, max_size=40), st.text("abc", min_size=1, max_size=14)
)
def test_automaton_count_matches_greedy_tokenization(pieces, word):
    expected = brute_force.count_greedy_tokens(WORD_START + word, pieces)
    assert count_pieces(build_automaton(pieces), word) == expected


def test_token_counts_match_wordpiece_tokenizer(spark):
    vocabulary = [
        "[UNK]",
        "a",
        "abcdx",
        "##b",
        "##c",
        "##cdy",
        "##dz",
        "w",
        "w1",
        "##eo",
        "##a",
        "b",
    ]
    vocabulary += [f"##{digit}" for digit in range(10)]
    token_to_id = {token: token_id for token_id, token in enumerate(vocabulary)}
    tokenizer = WordPiece(
        token_to_id, unk_token="[UNK]", max_input_chars_per_word=10**6
    )
    rows = [(1, "abcdz abcdx abcz abcd"), (2, "a" + "b" * 300), *make_edge_case_rows()]
    docs = documents(spark, rows).withColumn("n_tokens", F.lit("stale"))
    results = collect_in_input_order(
        count_tokens(docs, wordpiece_vocabulary(vocabulary))
    )
    for (_, text), result in zip(rows, results, strict=True):
        words = (text or "").split()
        token_ids = [token.id for word in words for token in tokenizer.tokenize(word)]
        counts = result["n_words"], result["n_tokens"], result["n_unknown"]
        assert counts == (len(words), len(token_ids), token_ids.count(0))
