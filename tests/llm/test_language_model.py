"""Check the sharded, quantised model against a dictionary-based reference and on held-out text."""

import math
import random
import zlib
from collections import Counter

import pytest

from mailframe.llm import jobs, language_model
from tests.llm.corpus import collect_by_doc_id, make_docs_df
from tests.support import assert_rows_equal, collect_dicts, collect_sorted_tuples


class ReferenceLanguageModel:
    def __init__(self, texts, order=3):
        self.order = order
        self.counts = Counter(
            ngram for text in texts for ngrams in self.grams(text) for ngram in ngrams
        )
        self.totals, self.followers = Counter(), Counter()
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.followers[ngram[:-1]] += 1

    def grams(self, text):
        """Yield the n-grams ending at each token, shortest first."""
        tokens = (b"", *(text or "").encode().lower().split(), b"")
        for end in range(2, len(tokens) + 1):
            yield [
                tokens[end - size : end] for size in range(1, min(self.order, end) + 1)
            ]

    def score(self, doc_id, text):
        row = {
            "doc_id": doc_id,
            "n_tokens": 0,
            "n_known": 0,
            "base_score": 0.0,
            "score": 0.0,
        }
        for unigram, *higher_order_ngrams in self.grams(text):
            probability = (self.counts[unigram] + 1) / (
                self.totals[()] + self.followers[()] + 1
            )
            row["base_score"] += math.log10(probability)
            for ngram in higher_order_ngrams:
                if total := self.totals[ngram[:-1]]:
                    probability = (
                        max(self.counts[ngram] - 0.9, 0)
                        + 0.9 * self.followers[ngram[:-1]] * probability
                    ) / total
            row["score"] += math.log10(probability)
            row["n_tokens"] += 1
            row["n_known"] += unigram in self.counts
        return row


def assert_scores(scores_df, expected):
    assert_rows_equal(scores_df.drop("score"), expected)
    expected_scores = {
        (row["doc_id"], row["n_tokens"]): row["score"] for row in expected
    }
    for row in collect_dicts(scores_df):
        # Quantising a factor of 10^-y shifts its log10 by at most sqrt(14 y) / 1022, and a token has up to three factors.
        exact_score = expected_scores[row["doc_id"], row["n_tokens"]]
        assert row["score"] == pytest.approx(
            exact_score, abs=math.sqrt(3 * row["n_tokens"] * 14 * -exact_score) / 1022
        )


def test_job_matches_reference_and_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir, sample_docs
):
    held_out_ids = {
        doc["doc_id"]
        for doc in sample_docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 2
    }
    reference_model = ReferenceLanguageModel(
        doc["text"] for doc in sample_docs if doc["doc_id"] not in held_out_ids
    )
    expected = [
        reference_model.score(doc["doc_id"], doc["text"])
        | {
            "held_out": doc["doc_id"] in held_out_ids,
            "train_tokens": reference_model.totals[()],
        }
        for doc in sample_docs
    ]
    scores_df = jobs.language_model_scores(spark, sample_dir)
    assert_scores(scores_df, expected)
    assert (
        scores_df.filter("held_out")
        .selectExpr("sum(score) > sum(base_score)")
        .first()[0]
    )


@pytest.mark.parametrize("order", [2, 4])
def test_edge_case_rows_match_reference_across_blocks_and_shards(
    odd_docs, odd_rows, tmp_path, as_if_large, order
):
    train_df = odd_docs.filter("doc_id IS NULL OR doc_id % 3 != 0")
    model = language_model.train_model(
        train_df, str(tmp_path), order, block_bytes=9000, shard_tokens=40_000
    )
    reference_model = ReferenceLanguageModel(
        (text for doc_id, text in odd_rows if doc_id is None or doc_id % 3), order
    )
    assert_scores(
        language_model.score_texts(odd_docs, model, 20_000),
        [reference_model.score(*row) for row in odd_rows],
    )


def test_hot_bigram_context_does_not_skew_shards_or_change_scores(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(2)
    rows = [
        (n, " ".join(f"of the w{rng.randrange(40_000)}" for _ in range(100)))
        for n in range(700)
    ]
    docs_df = make_docs_df(spark, rows)
    reference_model = ReferenceLanguageModel(text for _, text in rows[:600])
    default_model = language_model.train_model(
        docs_df.filter("doc_id < 600"), str(tmp_path / "whole")
    )
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 500)
    sharded_model = language_model.train_model(
        docs_df.filter("doc_id < 600"), str(tmp_path / "split"), 3, 0.9, 50_000, 9000
    )
    monkeypatch.undo()

    shard_sizes = sorted(file.stat().st_size for file in tmp_path.glob("split/trie-*"))
    assert (
        len(shard_sizes) == 21
        and shard_sizes[-1] < 1.5 * shard_sizes[10]
        and sharded_model.word_shards > default_model.word_shards
    )
    scores_df = language_model.score_texts(
        docs_df, language_model.load_model(spark, sharded_model.location)
    )
    assert collect_sorted_tuples(scores_df) == collect_sorted_tuples(
        language_model.score_texts(docs_df, default_model)
    )
    assert_scores(scores_df, [reference_model.score(*row) for row in rows])


def test_saved_model_scores_learned_word_order_higher(spark, tmp_path, as_if_large):
    rng = random.Random(1)

    def make_sentence():
        start = rng.randrange(50)
        return [f"w{(start + 7 * step) % 50}" for step in range(12)]

    language_model.train_model(
        make_docs_df(spark, [(n, " ".join(make_sentence())) for n in range(300)]),
        str(tmp_path),
    )
    words = make_sentence()
    test_df = make_docs_df(
        spark, [(1, " ".join(words)), (2, " ".join(rng.sample(words, 12)))]
    )
    scores = collect_by_doc_id(
        language_model.score_texts(
            test_df, language_model.load_model(spark, str(tmp_path))
        )
    )
    assert scores[1]["base_score"] == pytest.approx(scores[2]["base_score"])
    assert (
        scores[1]["score"] > scores[1]["base_score"] + 10
        and scores[2]["score"] < scores[2]["base_score"]
    )
    with pytest.raises(FileExistsError):
        language_model.train_model(test_df, str(tmp_path))


def test_model_trained_on_empty_input_assigns_probability_one(
    spark, tmp_path, as_if_large
):
    docs_df = make_docs_df(spark, [(1, "some words")])
    model = language_model.train_model(docs_df.limit(0), str(tmp_path))
    assert collect_sorted_tuples(language_model.score_texts(docs_df, model)) == [
        (1, 3, 0, 0.0, 0.0)
    ]
