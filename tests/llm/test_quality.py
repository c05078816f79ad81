"""Check text statistics against a Python reference, and both quality filters on held-out documents."""

import math
import random
import re
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from mailframe.llm import jobs, quality_classifier, quality_rules
from mailframe.llm.boosted_trees import fit_forest
from mailframe.sources.scratch import materialize
from tests.llm.corpus import (
    collect_by_doc_id,
    make_docs_df,
    random_prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import (
    assert_rows_equal,
    read_table,
    collect_dicts,
    collect_sorted_tuples,
)


def expected_quality_counts(doc_id, text):
    words = re.findall("[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


@pytest.fixture(scope="module")
def docs(spark, sample_dir):
    return jobs.read_table(spark, sample_dir, "documents")


@pytest.fixture(scope="module")
def even_labels(spark, sample_dir):
    return jobs.read_table(spark, sample_dir, "labels").filter("doc_id % 2 = 0")


@pytest.fixture(scope="module")
def held_out(sample_dir):
    return {
        row["doc_id"]: bool(row["quality"])
        for row in read_table(sample_dir, "labels")
        if row["doc_id"] % 2
    }


@pytest.fixture(scope="module")
def forest(docs, even_labels):
    return quality_rules.fit_rules(docs, even_labels)


@pytest.fixture(scope="module")
def classifier(docs, even_labels):
    return quality_classifier.fit_classifier(docs, even_labels)


def test_rules_job_matches_reference_counts_and_rejects_base_rule_failures(
    spark, sample_dir, sample_docs
):
    results_df = materialize(jobs.rule_verdicts(spark, sample_dir))
    assert_rows_equal(
        results_df.drop("kept", "score"),
        [expected_quality_counts(doc["doc_id"], doc["text"]) for doc in sample_docs],
    )
    assert collect_sorted_tuples(
        results_df.select("base_failed", "kept").distinct()
    ) == [(False, False), (False, True), (True, False)]


def test_edge_case_rows_match_reference_counts(odd_docs, odd_rows, forest):
    expected = [expected_quality_counts(*row) for row in odd_rows]
    assert_rows_equal(
        quality_rules.apply_rules(odd_docs, forest).select(*expected[0]), expected
    )


def test_forest_is_accurate_on_held_out_documents(docs, forest, held_out):
    predictions = collect_by_doc_id(
        quality_rules.apply_rules(docs, forest).select("doc_id", "score")
    )
    assert (
        np.mean(
            [
                (predictions[doc_id]["score"] >= 0.5) == label
                for doc_id, label in held_out.items()
            ]
        )
        > 0.98
    )


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(1)
    features = rng.random((4000, 3)).astype(np.float32)
    labels = (
        features[:, 0] - features[:, 1] + 0.4 * np.sin(12 * features).sum(axis=1) > 0
    )
    grid = np.repeat(rng.random((200, 1, 3)), 50, axis=1)

    def compute_deltas(forest, feature_index):
        sweep = grid.copy()
        sweep[:, :, feature_index] = np.linspace(0, 1, 50)
        return np.diff(forest.probabilities(sweep.reshape(-1, 3)).reshape(200, 50))

    unconstrained, constrained = (
        fit_forest(features, labels.astype(float), constraints)
        for constraints in ([0, 0, 0], [1, -1, 0])
    )
    assert (
        compute_deltas(unconstrained, 0).min() < -0.01
        and np.mean((unconstrained.probabilities(features) > 0.5) == labels) > 0.95
    )
    assert (
        compute_deltas(constrained, 0).min() > -1e-12
        and compute_deltas(constrained, 1).max() < 1e-12
    )
    assert (
        compute_deltas(constrained, 2).min() < -0.01
        and compute_deltas(constrained, 2).max() > 0.01
    )


def test_flattened_forest_matches_recursive_traversal():
    rng = np.random.default_rng(2)
    features = rng.integers(0, 9, (1500, 4)).astype(np.float32)
    labels = features[:, 0] * features[:, 1] > 4 * features[:, 2] + rng.normal(
        size=1500
    )
    forest = fit_forest(features, labels.astype(float), [1, 0, -1, 0])

    def traverse(node, row):
        if forest.left[node] == node:
            return forest.value[node]
        return traverse(
            (
                forest.left
                if row[forest.feature[node]] <= forest.threshold[node]
                else forest.right
            )[node],
            row,
        )

    expected = [
        1 / (1 + math.exp(-sum(traverse(root, row) for root in forest.roots)))
        for row in features[:300]
    ]
    assert (
        forest.probabilities(features[:300]) == pytest.approx(expected)
        and np.ptp(expected) > 0.9
    )


@pytest.mark.parametrize("planted", [8, 1])
def test_classifier_learns_few_spam_words_in_large_vocabulary(spark, planted):
    rng = random.Random(9)
    vocabulary = [f"w{number:05d}" for number in range(20_008)]

    def make_text(is_spam):
        words = rng.choices(vocabulary[8:], k=400 - planted * is_spam) + rng.sample(
            vocabulary[:8], planted * is_spam
        )
        return " ".join(rng.sample(words, 400))

    docs_df = make_docs_df(
        spark, [(doc_id, make_text(doc_id % 5 == 0)) for doc_id in range(3000)]
    )
    labels_df = docs_df.filter("doc_id < 2000").selectExpr(
        "doc_id", "INT(doc_id % 5 != 0) AS quality"
    )
    model = quality_classifier.fit_classifier(docs_df, labels_df)
    predictions = collect_by_doc_id(
        quality_classifier.classify(docs_df, model, lit(0), lit(0))
    )
    confusion_matrix = Counter(
        (doc_id % 5 != 0, predictions[doc_id]["kept"]) for doc_id in range(2000, 3000)
    )
    assert (
        confusion_matrix[False, False] >= 0.95 * 200
        and confusion_matrix[True, True] >= 0.99 * 800
    )


def estimate_prior_strength(parent_groups):
    """Estimate the ratio of within-group score variance to the variance between sibling groups, using ANOVA."""
    groups = [group for parent in parent_groups for group in parent]
    n_scores = sum(map(len, groups))
    within_variance = sum(
        (score - fmean(group)) ** 2 for group in groups for score in group
    ) / (n_scores - len(groups))
    between_sum_squares = sum(
        len(group) * (fmean(group) - fmean(sum(parent, []))) ** 2
        for parent in parent_groups
        for group in parent
    )
    effective_size = n_scores - sum(
        sum(len(group) ** 2 for group in parent) / sum(map(len, parent))
        for parent in parent_groups
    )
    return max(
        1,
        within_variance
        * effective_size
        / (between_sum_squares - (len(groups) - len(parent_groups)) * within_variance),
    )


def test_job_matches_reference_hierarchical_priors_on_heterogeneous_sites(
    spark, tmp_path
):
    rng, documents, labels = random.Random(4), [], []
    for host in range(12):
        host_rate = rng.uniform(0.1, 0.9)
        for path in [None, "a", "b"][: 1 + host % 3]:
            path_rate = host_rate + rng.uniform(-0.3, 0.3)
            for is_good in (
                rng.random() < path_rate for _ in range(rng.choice([1, 8, 90]))
            ):
                labels.append({"doc_id": len(documents), "quality": int(is_good)})
                text = random_prose(
                    rng, max(1, round(rng.gauss(60 + 30 * is_good, 15)))
                )
                documents.append(
                    {
                        "doc_id": len(documents),
                        "text": text,
                        "source": str(host),
                        "lang": path,
                    }
                )
    predictions = collect_by_doc_id(
        jobs.quality_scores(
            spark, write_corpus(spark, tmp_path, documents=documents, labels=labels)
        )
    )

    scores_by_host = defaultdict(lambda: defaultdict(list))
    for doc in documents:
        scores_by_host[doc["source"]][doc["lang"]].append(
            predictions[doc["doc_id"]]["document_score"]
        )
    host_groups = [
        list(scores_by_path.values()) for scores_by_path in scores_by_host.values()
    ]
    host_strength = estimate_prior_strength(
        [[sum(path_groups, []) for path_groups in host_groups]]
    )
    path_strength = estimate_prior_strength(host_groups)
    corpus_mean = (sum(row["document_score"] for row in predictions.values()) + 1) / (
        len(predictions) + 2
    )
    label_prior = (sum(label["quality"] for label in labels) + 1) / (len(labels) + 2)
    for doc in documents:
        row, scores_by_path = predictions[doc["doc_id"]], scores_by_host[doc["source"]]
        doc_score = row["document_score"]
        path_scores = scores_by_path[doc["lang"]]
        other_path_scores = [
            score
            for path, scores in scores_by_path.items()
            if path != doc["lang"]
            for score in scores
        ]
        host_prior = (host_strength * corpus_mean + sum(other_path_scores)) / (
            host_strength + len(other_path_scores)
        )
        path_prior = (path_strength * host_prior + sum(path_scores) - doc_score) / (
            path_strength + len(path_scores) - 1
        )
        odds = (
            path_prior
            / (1 - path_prior)
            * doc_score
            / (1 - doc_score)
            * (1 - label_prior)
            / label_prior
        )
        expected = {
            "host_prior": host_prior,
            "path_prior": path_prior,
            "score": odds / (1 + odds),
            "kept": odds >= 1,
        }
        assert row == pytest.approx(row | expected)
    assert (
        sum(
            row["kept"] != (row["document_score"] >= 0.5)
            for row in predictions.values()
        )
        > 10
    )


def test_classifier_is_accurate_on_held_out_documents(docs, classifier, held_out):
    predictions = collect_by_doc_id(
        quality_classifier.classify(docs, classifier, "source", "lang")
    )
    keep_rates = {
        label: np.mean(
            [
                predictions[doc_id]["kept"]
                for doc_id in held_out
                if held_out[doc_id] == label
            ]
        )
        for label in (0, 1)
    }
    assert keep_rates[True] > 0.99 and keep_rates[False] < 0.1


def test_classifier_handles_edge_case_rows_and_labels(
    spark, odd_docs, odd_rows, as_if_large
):
    labels_df = odd_docs.selectExpr(
        "doc_id",
        "explode(array(INT(text LIKE '%,%'), 1, NULL)) AS quality",
        "'extra' AS text",
    )
    model = quality_classifier.fit_classifier(odd_docs, labels_df, max_training_rows=30)
    predictions = collect_dicts(
        quality_classifier.classify(odd_docs, model, col("doc_id") % 3, lit(None))
    )
    assert Counter(row["doc_id"] for row in predictions) == Counter(
        doc_id for doc_id, _ in odd_rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["kept"] == (row["score"] >= 0.5)
        for row in predictions
    )


def test_rows_with_duplicate_ids_are_filtered_independently(spark, classifier):
    # The spam text is synthetic.
    good_text, spam_text = (
        random_prose(random.Random(1), 300),
        "buy### now$$$ cheap%%% " * 50,
    )
    docs_df = with_conflicting_columns(
        make_docs_df(
            spark,
            [
                (1, good_text),
                (1, good_text),
                (1, spam_text),
                (None, good_text),
                (None, spam_text),
            ],
        )
    )
    filtered_df = quality_classifier.drop_low_quality(
        docs_df, classifier, "host", "path"
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(filtered_df.select("doc_id", "text")) == [
        (None, good_text),
        (1, good_text),
        (1, good_text),
    ]


def test_models_trained_without_labels_reject_nothing(odd_docs, even_labels):
    empty_labels_df = even_labels.limit(0)
    assert (
        quality_rules.apply_rules(
            odd_docs, quality_rules.fit_rules(odd_docs, empty_labels_df)
        )
        .filter("kept = base_failed")
        .isEmpty()
    )
    model = quality_classifier.fit_classifier(odd_docs, empty_labels_df)
    assert (
        quality_classifier.classify(odd_docs, model, "host", "path")
        .filter("NOT kept")
        .isEmpty()
    )


def make_weak_evidence_docs(spark, site_specs):
    """Generate documents with noisy log-odds from (host, path, n_docs, good_rate) tuples and apply site priors."""
    rng, rows = random.Random(5), []
    for host, path, n_docs, good_rate in site_specs:
        for is_good in (rng.random() < good_rate for _ in range(n_docs)):
            rows.append(
                {
                    "host": host,
                    "path": path,
                    "truth": is_good,
                    "log_odds": 2 * rng.gauss(2 * is_good - 1, 1),
                }
            )
    evidence_df = materialize(spark.createDataFrame(pa.Table.from_pylist(rows)))
    return collect_dicts(
        quality_classifier.apply_site_priors(evidence_df, labelled_log_odds=0.0)
    )


def test_site_priors_improve_accuracy_and_shrink_sparse_sites_to_corpus_mean(spark):
    site_specs = [(f"good{n}", path, 150, 0.97) for n in range(8) for path in "ab"]
    site_specs += [(f"spam{n}", path, 150, 0.03) for n in range(8) for path in "ab"]
    rows = make_weak_evidence_docs(
        spark,
        [
            *site_specs,
            ("good0", "forum", 150, 0.03),
            ("good1", "new", 1, 0.5),
            ("unknown", "a", 1, 0.5),
        ],
    )
    accuracy = {
        name: np.mean([(row[name] > 0.5) == row["truth"] for row in rows])
        for name in ("score", "document_score")
    }
    assert accuracy["score"] > accuracy["document_score"] + 0.06
    priors = {(row["host"], row["path"]): row["path_prior"] for row in rows}
    assert (
        priors["good0", "forum"] < 0.35
        and priors["good1", "new"] > 0.7
        and abs(priors["unknown", "a"] - 0.5) < 0.03
    )


def test_homogeneous_sites_get_nearly_equal_priors(spark):
    priors = [
        row["path_prior"]
        for row in make_weak_evidence_docs(
            spark, [(f"host{n // 2}", str(n), 20, 0.5) for n in range(200)]
        )
    ]
    assert max(priors) - min(priors) < 0.08


def test_extracts_host_and_path_from_urls(spark):
    urls_df = spark.sql(
        "SELECT explode(array('https://WWW.A.example/blog/1?x=/y/', 'http://b.example/top', ':', NULL)) url"
    )
    sites_df = urls_df.select(
        *(
            column.alias(name)
            for column, name in zip(
                quality_classifier.extract_host_and_path("url"), "ab"
            )
        )
    )
    assert collect_sorted_tuples(sites_df) == [
        (None, None),
        (None, None),
        ("a.example", "blog"),
        ("b.example", ""),
    ]
