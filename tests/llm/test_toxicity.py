"""The kernel against its definition, and the classifier on held-out texts. All insults are made up for the tests."""

import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from mailframe.llm import jobs, kernel_svm, toxicity
from mailframe.llm import subsequence_kernel as kernel
from tests.llm.corpus import collect_by_doc_id, make_docs_df, random_prose, write_corpus
from tests.support import read_table, collect_dicts, collect_sorted_tuples

INSULTS = ["numbskull", "dimwit", "jackass", "buffoon", "придурок"]


def reference_subsequence_weights(symbols, n_starts=None):
    """Return the weight of each subsequence that starts within the first `n_starts` positions."""
    weights = Counter()
    for positions in itertools.combinations(
        range(len(symbols)), kernel.SUBSEQUENCE_LENGTH
    ):
        n_gaps = positions[-1] - positions[0] + 1 - kernel.SUBSEQUENCE_LENGTH
        if n_gaps <= kernel.MAX_GAPS and positions[0] < (n_starts or len(symbols)):
            weights[tuple(symbols[position] for position in positions)] += (
                kernel.GAP_DECAY**n_gaps
            )
    return weights


def dot_product(left, right):
    return sum(weight * right[subsequence] for subsequence, weight in left.items())


def random_sentence(rng, word):
    return f"{random_prose(rng, 4)} {word} {random_prose(rng, 4)}".replace(
        ".", ""
    ).replace("\n", " ")


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def score_texts(spark, model, texts):
    predictions = collect_by_doc_id(
        toxicity.score_toxicity(
            make_docs_df(spark, list(enumerate(texts))), model
        ).drop("text")
    )
    return [predictions[doc_id] for doc_id in range(len(texts))]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    benign_words = [
        "number",
        "skill",
        "with",
        "jacket",
        "buffet",
        "moon",
        "пример",
        "урок",
        "class",
        "dime",
    ]
    words = [
        rng.choice(benign_words if doc_id % 4 else INSULTS) for doc_id in range(2400)
    ]
    docs_df = make_docs_df(
        spark,
        [(doc_id, random_sentence(rng, word)) for doc_id, word in enumerate(words)]
        + [(None, "no id")],
    )
    labels = [(doc_id, int(word in INSULTS)) for doc_id, word in enumerate(words)]
    return toxicity.fit_toxicity(
        docs_df,
        make_labels_df(spark, [*labels, *labels[:9], (1, None), (None, 1), (-5, 1)]),
    )


def test_kernel_matrices_and_lookup_table_match_reference():
    rng = np.random.default_rng(3)
    strings = [
        rng.integers(1, 5, size, np.uint8).tobytes() for size in (4, 5, 9, 9, 15)
    ]
    symbols = rng.integers(0, 5, 70_000, np.uint8)
    positions = np.array(
        [*range(12), *range(32_755, 32_770), len(symbols) - kernel.PASSAGE_SYMBOLS]
    )
    passages = symbols[positions[:, None] + np.arange(kernel.PASSAGE_SYMBOLS)]
    landmarks = kernel.Landmarks(strings)

    landmark_weights = [reference_subsequence_weights(string) for string in strings]
    norms = np.sqrt([dot_product(weights, weights) for weights in landmark_weights])
    passage_weights = [
        reference_subsequence_weights(passage.tobytes(), kernel.PASSAGE_LENGTH)
        for passage in passages
    ]
    expected_kernel = (
        np.array(
            [
                [dot_product(left, right) for right in landmark_weights]
                for left in passage_weights
            ]
        )
        / norms
    )
    expected_gram = np.array(
        [
            [dot_product(left, right) for right in landmark_weights]
            for left in landmark_weights
        ]
    ) / np.outer(norms, norms)
    assert np.allclose(landmarks.kernel(passages), expected_kernel) and np.allclose(
        landmarks.among_themselves(), expected_gram
    )
    coefficients = rng.normal(size=len(strings))
    passage_sums = kernel.compute_passage_sums(
        kernel.compute_kernel_sums(symbols, landmarks.table(coefficients))
    )
    assert np.allclose(
        passage_sums[positions], expected_kernel @ coefficients, atol=1e-4
    )


def test_encode_sentences_splits_and_normalises_text():
    alphabet = kernel.fit_alphabet(["abcdefghijklmnopqrstuvwxyz"])
    texts = ["", "A b-c.d  e! 42.\n\nF o o l, sooooo", "...", "x y"]
    symbols, starts, text_indices = kernel.encode_sentences(texts, alphabet)
    symbol_to_letter = {
        alphabet[ord(letter)]: letter for letter in " abcdefghijklmnopqrstuvwxyz"
    }
    decoded = [
        "".join(symbol_to_letter.get(symbol, "") for symbol in sentence).split()
        for sentence in np.split(symbols, starts[1:])
    ]
    assert decoded == [
        ["a", "bcd", "e"],
        ["fool", "soo"],
        ["x", "y"],
    ] and text_indices.tolist() == [1, 1, 3]


def test_linear_svm_converges_to_optimum():
    rng = np.random.default_rng(4)
    features = rng.normal(size=(300, 6))
    costs = rng.uniform(0.1, 2, 300)
    labels = np.sign(features[:, 0] + rng.normal(size=300) / 3)
    weights = kernel_svm.fit_linear_svm(features, labels, costs)
    assert np.allclose(
        weights,
        (costs * labels * np.maximum(1 - labels * (features @ weights), 0)) @ features,
        atol=0.01,
    )


@pytest.mark.parametrize(
    "disguise",
    [
        str.upper,
        ".".join,
        " ".join,
        lambda word: f"{word[:3]} {word[3:]}",
        lambda word: f"{word[:2]}x{word[2:]}",
        lambda word: f"{word[:2]}*7{word[2:4]}{word[4] * 6}{word[5:]}",
    ],
)
def test_flags_obfuscated_insults_but_not_clean_sentences(spark, model, disguise):
    rng = random.Random(5)
    words = [
        *map(disguise, INSULTS * 20),
        *["number", "buffet", "jacket", "урок", ""] * 40,
    ]
    flagged = [
        row["score"] >= 0.5
        for row in score_texts(
            spark, model, [random_sentence(rng, word) for word in words]
        )
    ]
    assert sum(flagged[:100]) >= 95 and sum(flagged[100:]) <= 1


def test_detects_insult_anywhere_in_long_text_without_flagging_adjacent_rows(
    spark, model
):
    long_text = random_prose(random.Random(6), 300_000)
    long_sentence = "an " * (2**19 // 3)
    texts = [
        long_text,
        f"dimwit {long_text}",
        f"{long_text} dimwit",
        f"{long_sentence}dimwit {long_sentence}",
        long_sentence,
        "dimwit",
        "an",
        "dimwit",
    ]
    assert [row["score"] >= 0.5 for row in score_texts(spark, model, texts)] == [
        "dimwit" in text for text in texts
    ]


def test_handles_edge_case_rows_and_conflicting_columns(odd_docs, odd_rows, model):
    scored_df = toxicity.score_toxicity(odd_docs, model)
    assert set(scored_df.columns) == {*odd_docs.columns, *toxicity.OUTPUT_COLUMNS}
    scored_rows = collect_sorted_tuples(
        scored_df.select("text", *toxicity.OUTPUT_COLUMNS)
    )
    assert len(scored_rows) == len(odd_rows) and len(set(scored_rows)) == len(
        {text for _, text in odd_rows}
    )
    min_score = min(score for _, score, *_ in scored_rows)
    assert all(
        0 < score < 0.5 and (text or (score, n) == (min_score, 0))
        for text, score, _, n, _ in scored_rows
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (1, 1)], [(0, 0), (2, 1)], [(2, 0), (3, 1)]]
)
def test_flags_nothing_without_training_text_from_both_classes(spark, labels):
    texts = ["dimwit", "a dimwit", "", None]
    model = toxicity.fit_toxicity(
        make_docs_df(spark, list(enumerate(texts))), make_labels_df(spark, labels)
    )
    assert all(0 < row["score"] < 0.5 for row in score_texts(spark, model, texts))


def test_training_sample_respects_row_and_byte_limits(spark):
    docs_df = make_docs_df(
        spark,
        [(doc_id, "x" * (10**6 if doc_id < 2 else 100)) for doc_id in range(400)] * 2,
    )
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    )
    for max_rows, max_bytes in [(30, 10**8), (10**6, 3000)]:
        _, is_toxic, weights = toxicity._collect_training_sample(
            docs_df, labels_df, max_rows, max_bytes
        )
        assert (len(is_toxic), is_toxic.sum()) == (30, 10) and weights[
            is_toxic
        ].sum() == pytest.approx(100)


def test_precision_and_recall_on_held_out_multilingual_documents(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    predictions = collect_by_doc_id(jobs.toxicity_scores(spark, data_dir))
    held_out_labels = [
        row
        for row in read_table(data_dir, "labels")
        if predictions[row["doc_id"]]["held_out"]
    ]
    confusion_matrix = Counter(
        (row["toxic"], predictions[row["doc_id"]]["predicted"])
        for row in held_out_labels
    )
    assert confusion_matrix[1, 1] > 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )


@pytest.mark.parametrize("fold", [2, 3])
def test_recall_stays_high_for_every_language_with_fewer_labels(
    spark, sample_dir, fold
):
    docs_df, labels_df = (
        jobs.read_table(spark, sample_dir.replace("sf0.01", "sf0.1"), name)
        for name in ("documents", "labels")
    )
    held_out_filter = f"crc32(BINARY(STRING(doc_id))) % 5 IN (0, {fold})"
    model = toxicity.fit_toxicity(docs_df, labels_df.filter(f"NOT {held_out_filter}"))
    toxic_scores_df = toxicity.score_toxicity(
        docs_df.join(
            labels_df.filter(f"toxic = 1 AND {held_out_filter}"), "doc_id", "semi"
        ),
        model,
    )
    recall_by_lang = collect_sorted_tuples(
        toxic_scores_df.selectExpr("lang", "INT(score >= 0.5) AS caught")
        .groupBy("lang")
        .avg("caught")
    )
    assert (
        len(recall_by_lang) == 4 and min(recall for _, recall in recall_by_lang) >= 0.75
    )


def test_significant_passages_isolate_toxic_word_made_of_common_syllables():
    rng = random.Random(8)
    is_toxic = np.arange(600) % 10 == 0
    texts = [
        f"{random_prose(rng, 60)} {'stingreble' * int(label)} {random_prose(rng, 60)}"
        for label in is_toxic
    ]
    alphabet = kernel.fit_alphabet(texts)
    sentences = kernel.encode_sentences(texts, alphabet)
    toxic_substring = bytes(alphabet[ord(letter)] for letter in "tingrebl")
    positions = kernel_svm._find_significant_passages(sentences, is_toxic)
    assert (
        len(positions)
        >= is_toxic.sum()
        == sum(
            toxic_substring in sentences.symbols[start:][:16].tobytes()
            for start in positions
        )
    )
    assert len(positions) <= 1.2 * is_toxic.sum() and not len(
        kernel_svm._find_significant_passages(sentences, np.roll(is_toxic, 1))
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    documents = [
        {"doc_id": doc_id, "text": "you dimwit" if doc_id % 2 else "good day"}
        for doc_id in range(300)
    ]
    held_out_ids = [
        doc_id for doc_id in range(300) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    labels = [{"doc_id": doc_id, "toxic": doc_id % 2} for doc_id in held_out_ids]
    predictions = collect_dicts(
        jobs.toxicity_scores(
            spark, write_corpus(spark, tmp_path, documents=documents, labels=labels)
        )
    )
    assert (
        sorted(row["doc_id"] for row in predictions if row["held_out"]) == held_out_ids
    )
    assert len({(row["score"], row["predicted"]) for row in predictions}) == 1
