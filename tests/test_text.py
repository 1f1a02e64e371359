import itertools
import random


from lyrictide.functions.stemming import stem
from lyrictide.functions.text import tokenize_message, tokenize_document
from lyrictide.operators.terms import stem_distinct_tokens
from tests import plain_stemmer
from tests.support import create_df, collect_sorted_tuples

EXPECTED_TOKENS = {
    "I LOVE it http://t.example/x #food @bob": ["i", "love", "it", "food", "bob"],
    "love\nfood\tnow": ["love\nfood\tnow"],
    "love,food": ["lovefood"],
    "café don’t don't": ["caf", "dont", "don't"],
    "HTTP://X.CO ok": ["httpxco", "ok"],
    "xhttpy z http": ["x", "z", "http"],
    "http://x love http://y\vstays": ["\vstays"],
    "rock-n-roll  2night": ["rock-n-roll", "night"],
    "😋 42 ": [],
    "": [],
}

KNOWN_STEMS = """
    dancing>danc lovely>love shopping>shop skies>sky dying>die generously>generous news>news
    ties>tie cries>cri gas>gas gaps>gap kiwis>kiwi caresses>caress agreed>agre feed>feed
    luxuriated>luxuri hopping>hop hoped>hope cry>cri by>by say>say innings>inning exceeds>exceed
    consignment>consign consistency>consist consolatory>consolatori conspicuously>conspicu
    constable>constabl knackeries>knackeri kneeling>kneel knightly>knight knives>knive
    communism>communism arsenal>arsenal national>nation 'tis>tis dog's>dog dogs'>dog ''s> 's>'s
"""


def evaluate_column(spark, texts, column):
    return dict(
        collect_sorted_tuples(
            create_df(spark, zip(texts), "text string").select("*", column)
        )
    )


def test_tokenize_message_normalizes_and_splits_on_spaces_only(spark):
    assert (
        evaluate_column(spark, EXPECTED_TOKENS, tokenize_message("text"))
        == EXPECTED_TOKENS
    )


def test_tokenize_document_splits_on_ascii_whitespace(spark):
    text = "One\ntwo\t\vthree\r\n\ffour five"
    expected = {text: ["one", "two", "three", "fourfive"], None: None}
    assert evaluate_column(spark, expected, tokenize_document("text")) == expected


def test_stem_matches_published_examples(spark):
    expected = dict(pair.split(">") for pair in KNOWN_STEMS.split())
    assert evaluate_column(spark, expected, stem("text")) == expected
    assert {word: plain_stemmer.stem(word) for word in expected} == expected


def test_stem_matches_reference_on_suffix_pairs_and_random_strings(spark):
    bases = [
        "",
        "a",
        "b",
        "y",
        "'",
        "ab",
        "tr",
        "hop",
        "bow",
        "say",
        "gener",
        "parol",
        "x-a\nb",
    ]
    endings = "' 's 's' s ss us sses ies ied ed eed eedly edly ing ingly y ly e l ll t tt at \n"
    suffixes = ["", *endings.split(" "), *plain_stemmer.STEP_2, *plain_stemmer.STEP_3]
    suffixes += plain_stemmer.STEP_4
    words = set(map("".join, itertools.product(bases, suffixes, suffixes)))
    rng = random.Random(7)
    alphabet = "aeiyybdlnsstg'-\n"
    words |= {
        "".join(rng.choices(alphabet, k=rng.randint(1, 8))) for _ in range(40_000)
    }
    assert evaluate_column(spark, words, stem("text")) == {
        w: plain_stemmer.stem(w) for w in words
    }


def test_each_distinct_token_is_stemmed_once(spark):
    messages_df = create_df(spark, [("Dancing skies, a",), ("dancing",)], "text string")
    assert collect_sorted_tuples(stem_distinct_tokens(messages_df)) == [
        ("a", "a"),
        ("dancing", "danc"),
        ("skies", "sky"),
    ]
