import itertools
import random

import pytest
from pyspark.sql import functions as F
from lyrictide.operators.custom_themes import match_words, recommend_for_expanded_themes
from lyrictide.operators.joins import salted_join
from lyrictide.operators.word_neighbours import find_related_words, expand_themes
from tests.brute_force import cosine, rank_top_k, collect_vectors
from tests.support import (
    FIRST_BATCH_ID,
    assert_same_rows,
    at,
    create_df,
    group_rows,
    make_message_payload,
    collect_sorted_tuples,
)

MESSAGE_SCHEMA = "seq bigint, batch_id bigint, text string"


@pytest.mark.usefixtures("either_placement")
def test_words_match_as_literal_substrings(spark):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("ab .%é✨😋\n", k=rng.randint(0, 30))) for _ in range(600)
    ]
    words = {
        "".join(rng.choices("abA .%é✨😋", k=rng.randint(1, 4))) for _ in range(300)
    }
    words |= {"a" * 500, max(texts, key=len)}
    matches_df = match_words(
        create_df(
            spark, [(seq, 0, text) for seq, text in enumerate(texts)], MESSAGE_SCHEMA
        ),
        create_df(spark, [(word,) for word in words], "word string"),
        ["seq"],
    )
    expected = [
        (seq, word) for seq, text in enumerate(texts) for word in words if word in text
    ]
    assert_same_rows(matches_df, expected)


def test_expanded_theme_counts_each_message_in_its_latest_batch_once(
    spark, example_index
):
    texts = [
        (1, "xx night"),
        (5, "yy food"),
        (5, "yy zz love"),
        (5, "ww dancing"),
        (9, "zz"),
    ]
    feed_rows = [
        (seq, at(240 * batch), 1, make_message_payload(text))
        for seq, (batch, text) in enumerate(texts)
    ]
    expansions = [("xx", "xx"), ("xx", "yy"), ("xx", "zz"), ("ww", "ww"), ("vv", "vv")]
    recommendations_df = recommend_for_expanded_themes(
        create_df(spark, feed_rows, "feed_records"),
        create_df(
            spark,
            enumerate(["xx", "ww", "vv", None]),
            "user_id bigint, theme_word string",
        ),
        create_df(spark, expansions, "theme_word string, word string"),
        example_index,
    )
    track_vectors = collect_vectors(example_index.tracks, "track_id")
    expected = [
        (user_id, FIRST_BATCH_ID + 5, *row)
        for user_id, query in {0: {0: 1.0, 3: 1.0}, 1: {1: 1.0}}.items()
        for row in rank_top_k(
            {
                track_id: cosine(query, vector)
                for track_id, vector in track_vectors.items()
            },
            10,
        )
    ]
    assert_same_rows(
        recommendations_df.select("user_id", "batch_id", "track_id", "rank", "score"),
        expected,
    )


def test_salted_join_distributes_skewed_key_across_partitions(spark):
    join_key = F.when(F.col("id") < 2_990, 0).otherwise(F.col("id"))
    skewed_df = spark.range(3_000).withColumn("key", join_key)
    lookup_df = create_df(
        spark, [(0, "a"), (0, "b"), (2_999, "c"), (-1, "d")], "key bigint, value string"
    )
    joined_df = salted_join(skewed_df, lookup_df, "key", spread_by="id")
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            joined_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 2 * 2_990 + 1
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_rare_word_is_expanded_with_words_from_same_topic(spark):
    # Each synthetic message samples its words from one of two topic vocabularies.
    rng = random.Random(11)
    words_by_topic = {
        topic: [f"{topic}{a}{b}" for a in "abcdefgh" for b in "abcdefghij"]
        for topic in ("eat", "run")
    }
    texts = [
        " ".join(rng.sample(words_by_topic[topic], 5))
        for topic in words_by_topic
        for _ in range(1_500)
    ]
    texts += [
        f"{' truffle '.join(rng.sample(words_by_topic['eat'], 2))}" for _ in range(8)
    ]
    theme_words = ["Truffle", "run", "unheard", ":)", "", None]
    expanded_df = expand_themes(
        create_df(
            spark,
            [(seq, seq % 2, text) for seq, text in enumerate(texts)],
            MESSAGE_SCHEMA,
        ),
        create_df(
            spark,
            [(user_id, word, None) for user_id, word in enumerate(theme_words)],
            "listeners",
        ),
        messages_per_batch=150,
    )
    rows_by_theme = group_rows(expanded_df.orderBy("position"), "theme_word")
    expansions = {word: rows for (word,), rows in rows_by_theme.items()}

    other_expansions = {
        word: rows for word, rows in expansions.items() if word != "Truffle"
    }
    assert {
        word: (len(rows), rows[0]["enough"]) for word, rows in other_expansions.items()
    } == {
        "run": (1, True),
        "unheard": (1, False),
        ":)": (1, False),
    }
    words = [row["word"] for row in expansions["Truffle"]]
    assert words[:2] == ["Truffle", "truffle"]
    assert set(words[2:]) <= set(words_by_topic["eat"])
    assert [row["enough"] for row in expansions["Truffle"]] == [False] * (
        len(words) - 1
    ) + [True]
    for row in expansions["Truffle"]:
        cumulative_words = words[: row["position"] + 1]
        assert row["n_messages"] == sum(
            any(word in text for word in cumulative_words) for text in texts
        )


def test_related_words_use_rare_contexts_and_all_phrase_tokens(spark):
    # Thousands of synthetic filler words are more frequent than the only informative contexts.
    filler_words = [
        "".join(letters) for letters in itertools.product("bcdfghjklmnpqr", repeat=3)
    ]
    texts = [" ".join(filler_words)] * 3 + [
        "red zebra",
        "pink zebra",
        "panthers yak",
        "cats yak",
    ]
    related_df = find_related_words(
        create_df(
            spark, [(seq, 0, text) for seq, text in enumerate(texts)], MESSAGE_SCHEMA
        ),
        create_df(spark, [("Red Panthers",)], "theme_word string"),
        n_uses=4,
    )
    assert collect_sorted_tuples(related_df.select("word")) == [
        ("cats",),
        ("panthers",),
        ("pink",),
        ("red",),
    ]
