import random
from itertools import product
from types import SimpleNamespace

import pytest

from lyrictide.llm.deobfuscation import (
    WORD_START,
    Deobfuscator,
    fit_character_model,
    build_lattice,
)
from lyrictide.llm.queries import read_table, toxicity_scores
from lyrictide.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    documents,
    collect_in_input_order,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_df, collect_dicts

# The insults and their obfuscated variants are synthetic test data.
INSULTS = ["idiot", "stupid", "moron", "loser"]
NON_TOXIC_WORDS = "you are a good and well known friend i see the idea of more students closer".split()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, generate_text(doc_id, 30, NON_TOXIC_WORDS)) for doc_id in range(150)
    ]
    rows += [
        (150 + n, f"{generate_text(-n, 30, NON_TOXIC_WORDS)} {rng.choice(INSULTS)}")
        for n in range(50)
    ]
    labels = [(doc_id, int(doc_id >= 150)) for doc_id, _ in rows]
    labels += [(0, 0), (1, None), (None, 1), (9000, 0), (9006, 0), (77777, 1)]
    docs_df = documents(spark, rows + make_edge_case_rows())
    return fit_toxicity(docs_df, create_df(spark, labels, "doc_id bigint, toxic int"))


@pytest.fixture(scope="module")
def restorer(model):
    return Deobfuscator(SimpleNamespace(value=model.characters))


@pytest.mark.parametrize(
    "written, meant",
    [
        ("You 1d10t!", "you idiot!"),
        ("$tup!d l0ser", "stupid loser"),
        ("you are a m o r o n, see", "you are a moron, see"),
        ("good\ni d i o t", "good\nidiot"),
        ("s.t.u.p.i.d mo-ron", "stupid moron"),
        ("stuuuuupid looooser", "stupid loser"),
        ("iddiot st*pid", "idiot stupid"),
        ("l 0 s 3 r", "loser"),
        (
            "a good, well-known friend in 2024!!!",
            "a good, well-known friend in 2024!!!",
        ),
    ],
)
def test_restore_deobfuscates_text_and_preserves_normal_spelling(
    restorer, written, meant
):
    assert restorer.restore(written) == meant


@pytest.mark.parametrize(
    "written", ["1d!0t", "m o r 0 n", "gooo0d", "l*5.er", "w3ll", "1111"]
)
def test_viterbi_finds_minimum_cost_path(restorer, written):
    def compute_path_cost(path):
        context, total_cost = WORD_START, 0.0
        for candidate, channel_cost in [*path, (" ", 0.0)]:
            context, surprisal = restorer.advance(context, candidate)
            total_cost += channel_cost + surprisal
        return total_cost

    best_path = min(product(*build_lattice(written)), key=compute_path_cost)
    assert restorer.decode(written) == "".join(candidate for candidate, _ in best_path)


def test_insults_score_high_regardless_of_obfuscation(spark, model):
    toxic = [
        "IDIOT",
        "1d10t.",
        "you m o r o n",
        "loooser",
        generate_text(1, 50_000, NON_TOXIC_WORDS) + " $tupid",
    ]
    non_toxic = [
        "a good idea",
        "closer to an idiom we lose",
        generate_text(2, 50_000, NON_TOXIC_WORDS),
    ]
    rows = list(enumerate(toxic + non_toxic)) + make_edge_case_rows()
    scores = [
        row["score"]
        for row in collect_in_input_order(score_toxicity(documents(spark, rows), model))
    ]
    assert len(scores) == len(rows)
    assert all(0.5 < score <= 1 for score in scores[: len(toxic)])
    assert all(0 <= score < 0.05 for score in scores[len(toxic) :])


def predict_within_corpus(spark, tables_dir, texts):
    rows = [
        (doc_id, generate_text(doc_id, 30, NON_TOXIC_WORDS)) for doc_id in range(150)
    ]
    rows += [
        (150 + n, f"{generate_text(-n, 30, NON_TOXIC_WORDS)} {INSULTS[n % 4]}")
        for n in range(60)
    ]
    labels = [(doc_id, int(doc_id >= 150)) for doc_id, _ in rows]
    rows += enumerate(texts, 1000)
    create_df(spark, rows, "doc_id bigint, text string").write.parquet(
        f"{tables_dir}/documents.parquet"
    )
    create_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    scored_rows = collect_dicts(
        toxicity_scores(spark, str(tables_dir)).filter("doc_id >= 1000")
    )
    return {texts[row["doc_id"] - 1000]: row["predicted"] for row in scored_rows}


def test_doubled_letters_are_deobfuscated_even_when_present_in_corpus(spark, tmp_path):
    # Synthetic obfuscated inputs.
    toxic = ["you iddiot", "stuupid", "a mooron!", "ssttuuppiidd", "lloosseerr"]
    non_toxic = ["a good idea", "see a well known friend"]
    predictions = predict_within_corpus(spark, tmp_path, 2 * toxic + non_toxic)
    assert predictions == dict.fromkeys(toxic, 1) | dict.fromkeys(non_toxic, 0)


def test_split_words_are_rejoined_across_any_separator(spark, tmp_path):
    # Synthetic obfuscated inputs.
    toxic = [
        "you are stu pid",
        "st up id friend",
        "i  d  i  o  t",
        "i. d. i. o. t",
        "l0 ser",
    ]
    toxic += ["a m\to\tr\to\tn", "l\no\ns\ne\nr!", "(m - o - r - o - n)", "id-\r\niot"]
    non_toxic = ["i see a good idea", "more of a friend", "closer\tof the students"]
    predictions = predict_within_corpus(spark, tmp_path, toxic + non_toxic)
    assert predictions == dict.fromkeys(toxic, 1) | dict.fromkeys(non_toxic, 0)


def test_restore_preserves_separators_between_whole_words(restorer):
    text = f" {generate_text(5, 500, NON_TOXIC_WORDS)}.\r\n\tyou  see - a friend of 70 students "
    assert restorer.restore(text) == text


def test_character_model_retains_rare_script_counts_among_frequent_ngrams(spark):
    alphabets = ["abcdefghijklmnopqrstuvwxyz", "бвгджзклмнпрстфхцч"]
    words = ["".join(word) for word in product(*alphabets, repeat=2)]
    rows = [(0, " ".join(words)), (1, " ".join(words)), (2, "γάτα")]
    counts, contexts = fit_character_model(documents(spark, rows))
    assert len(words) > 200_000 and all(counts.get(word) == 2 for word in words)
    assert [counts.get("γάτα"[start:]) for start in range(4)] == [1, 1, 1, 1]
    assert contexts["γάτ"] == contexts["τ"] == (1, 1)
    assert contexts[""][0] == 5 * (2 * len(words) + 1)


def test_model_fitted_on_empty_tables_detects_no_toxicity(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity(empty_df, create_df(spark, [], "doc_id bigint, toxic int"))
    assert collect_in_input_order(score_toxicity(empty_df, model)) == []
    assert (
        collect_in_input_order(score_toxicity(documents(spark, [(1, "1d10t")]), model))[
            0
        ]["score"]
        < 0.05
    )


def test_held_out_precision_and_recall_meet_thresholds(spark, data_dir):
    # Smaller scale factors have too few held-out toxic texts to measure precision and recall.
    tables_dir = str(data_dir / "sf0.1")
    labels_df = read_table(spark, tables_dir, "labels")
    rows = collect_dicts(
        toxicity_scores(spark, tables_dir).filter("held_out").join(labels_df, "doc_id")
    )
    true_positives = sum(row["predicted"] * row["toxic"] for row in rows)
    assert true_positives >= 0.9 * sum(row["predicted"] for row in rows)
    assert true_positives >= 0.9 * sum(row["toxic"] for row in rows)


def test_doubled_letter_is_decoded_once_per_context(model):
    decode_calls = []

    class SpyDeobfuscator(Deobfuscator):
        def decode(self, token):
            decode_calls.append(token)
            return super().decode(token)

    restorer = SpyDeobfuscator(SimpleNamespace(value=model.characters))
    words = ["stuupid", "stuupid,", "stuupid.", "stuupidly", "stuupidest..."]
    restored = [restorer.restore(word) for word in words]
    assert decode_calls == ["stuupid"]
    assert restored == [restorer.decode(word) for word in words]


def test_unobfuscated_words_skip_per_token_decoding(model):
    restorer = Deobfuscator(SimpleNamespace(value=model.characters))
    assert (
        restorer.restore("The students, you 1d10t friend.")
        == "the students, you idiot friend."
    )
    assert list(restorer.tokens) == ["1d10t"]


def test_restore_all_processes_texts_independently(restorer):
    # Synthetic obfuscated inputs.
    unchanged = ["you stu", "pid", "", " ", "."]
    texts = [*unchanged, "i d i o t", "- m o r o n\n", "γά l0ser 𐐨", "stu pid"]
    expected = [*unchanged, "idiot", "- moron\n", "γά loser 𐐨", "stupid"]
    assert restorer.restore_all(texts) == expected
    assert restorer.restore_all([]) == []
