"""Evaluate the ML jobs on held-out data and check that it never leaks into training."""

import datetime
import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from mailframe.graph.network import symmetrize_edges
from mailframe.learning import text_classifier
from mailframe.learning.aliases import link_aliases
from mailframe.plans import models
from mailframe.sources.archive import Archive
from mailframe.sources.snapshots import Snapshot
from tests.awkward_archive import make_email_row
from tests.support import (
    assert_rows_equal,
    read_table,
    collect_dicts,
    settings,
    query_duckdb,
    collect_sorted_tuples,
    write_tables,
)

NOON = datetime.datetime(2023, 5, 1, 12, tzinfo=datetime.UTC)


def stored(spark, output_dir, table_name):
    return collect_dicts(Snapshot.latest(spark, str(output_dir)).read(table_name))


def check_scores(result_df, data_dir, label_col):
    """Validate labels and score ranges, and return the ROC AUC on held-out emails."""
    expected = query_duckdb(
        data_dir,
        f"""SELECT email_id, nullif(avg(CAST({label_col} AS INTEGER)), 0.5) > 0.5 AS label, body_sha256 < '4' AS held_out
            FROM emails LEFT JOIN email_labels USING (email_id) GROUP BY email_id, body_sha256""",
    )
    assert_rows_equal(result_df.select("email_id", "label", "held_out"), expected)
    rows = collect_dicts(result_df)
    assert all(0 <= row["score"] <= 1 for row in rows)
    positives, negatives = (
        [row["score"] for row in rows if row["held_out"] and row["label"] is label]
        for label in (True, False)
    )
    return (
        (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2
        if positives and negatives
        else None
    )


def test_classify_automatic_mail(spark, sample_dir, tmp_path):
    result_df = models.classify_automatic_mail(spark, sample_dir, str(tmp_path))
    auc = check_scores(result_df, sample_dir, "automatic")
    rows = {row["email_id"]: row for row in collect_dicts(result_df)}
    confusion = Counter(
        (row["label"], row["is_auto"]) for row in rows.values() if row["held_out"]
    )
    f1 = (
        2
        * confusion[True, True]
        / (2 * confusion[True, True] + confusion[True, False] + confusion[False, True])
    )
    assert auc >= 0.85 and f1 >= 0.6
    [metrics] = stored(spark, tmp_path, "quality")
    assert (metrics["area_under_roc"], metrics["f1"]) == pytest.approx(
        (auc, f1), abs=0.002
    )

    emails = read_table(sample_dir, "emails")
    scores_by_text = defaultdict(set)
    for email in emails:
        email["is_auto"] = rows[email["email_id"]]["score"] >= 0.5
        scores_by_text[email["subject"], email["body"]].add(
            rows[email["email_id"]]["score"]
        )
    assert_rows_equal(Archive(spark, str(tmp_path)).emails, emails)
    assert all(len(distinct_scores) == 1 for distinct_scores in scores_by_text.values())


def test_prediction_avoids_shuffle_and_preserves_schema(
    spark, awkward_dir, as_if_large, capsys
):
    archive = Archive(spark, awkward_dir)
    labels_df = text_classifier.compute_majority_labels(
        archive.email_labels, "automatic"
    )
    model = text_classifier.train(archive.emails, labels_df, iterations=1)
    predictions_df = text_classifier.with_prediction(model, archive.emails, "is_auto")
    predictions_df.explain()
    assert (
        "Exchange" not in capsys.readouterr().out
        and predictions_df.dtypes == archive.emails.dtypes
    )


def test_rank_relevant_mail_does_not_leak_held_out_labels(spark, sample_dir, tmp_path):
    result_df = models.rank_relevant_mail(spark, sample_dir, str(tmp_path / "out"))
    assert check_scores(result_df, sample_dir, "relevant") >= 0.85
    rows = collect_dicts(result_df)
    queue = sorted(
        (row for row in rows if row["label"] is None),
        key=lambda row: (-row["score"], row["email_id"]),
    )
    assert [row["queue_place"] for row in queue] == list(range(1, len(queue) + 1))
    assert all(row["queue_place"] is None for row in rows if row["label"] is not None)
    assert len(stored(spark, tmp_path / "out", "review_queue")) == len(queue)

    held_out_ids = {row["email_id"] for row in rows if row["held_out"]}
    labels = read_table(sample_dir, "email_labels")
    flipped_labels = [
        (
            row | {"relevant": not row["relevant"]}
            if row["email_id"] in held_out_ids
            else row
        )
        for row in labels
    ]
    flipped_dir = write_tables(
        tmp_path,
        {"emails": read_table(sample_dir, "emails"), "email_labels": flipped_labels},
    )
    scores = dict(
        collect_sorted_tuples(
            models.rank_relevant_mail(spark, flipped_dir).select("email_id", "score")
        )
    )
    assert scores == pytest.approx(
        {row["email_id"]: row["score"] for row in rows}, abs=1e-9
    )


def test_classifier_handles_conflicting_labels_and_empty_texts(
    spark, awkward_dir, as_if_large
):
    check_scores(
        models.classify_automatic_mail(spark, awkward_dir), awkward_dir, "automatic"
    )


@pytest.mark.parametrize("verdicts", [[], [True, True]])
def test_classifier_scores_all_rows_with_fewer_than_two_classes(
    spark, tmp_path, verdicts
):
    emails = [
        make_email_row(email_id, body=f"note number {email_id}")
        for email_id in range(6)
    ]
    labels = [
        {"email_id": email_id, "relevant": label}
        for email_id, label in enumerate(verdicts)
    ]
    input_dir = write_tables(tmp_path, {"emails": emails, "email_labels": labels})
    check_scores(models.rank_relevant_mail(spark, input_dir), input_dir, "relevant")


def test_suggest_recipients(spark, data_dir, tmp_path):
    train_recipients = defaultdict(set)
    test_recipients = defaultdict(set)
    query = """SELECT from_person_id, person_id, sent_utc < TIMESTAMPTZ '2023-07-01 00:00:00+00' AS early
                   FROM emails JOIN email_recipients USING (email_id)
                   WHERE from_person_id <> person_id AND early IS NOT NULL"""
    for sender, recipient, is_train in map(dict.values, query_duckdb(data_dir, query)):
        (train_recipients if is_train else test_recipients)[sender].add(recipient)
    in_degrees = Counter(
        person
        for known_recipients in train_recipients.values()
        for person in known_recipients
    )
    popularity_ranking = sorted(
        in_degrees.keys() | train_recipients.keys(),
        key=lambda person: (-in_degrees[person], person),
    )

    suggestions = defaultdict(list)
    for sender, rank, person in collect_sorted_tuples(
        models.suggest_recipients(spark, data_dir, str(tmp_path))
    ):
        suggestions[sender].append(person)
        assert rank == len(suggestions[sender])
    assert suggestions.keys() <= train_recipients.keys()
    metrics = Counter()
    for sender, known_recipients in train_recipients.items():
        candidates = [
            person
            for person in popularity_ranking
            if person != sender and person not in known_recipients
        ]
        assert (
            len(suggestions[sender])
            == len(set(suggestions[sender]) & set(candidates))
            == min(5, len(candidates))
        )
        if new_recipients := test_recipients[sender] - known_recipients:
            metrics.update(
                judged=1,
                hits=bool(new_recipients & set(suggestions[sender])),
                baseline_hits=bool(new_recipients & set(candidates[:5])),
            )
    [report] = stored(spark, tmp_path, "hit_rates")
    assert {name: report[name] for name in metrics} == metrics
    assert metrics["judged"] < 50 or metrics["hits"] > 1.2 * metrics["baseline_hits"]


def test_forecast_beats_mean_baseline_and_ignores_future_data(spark, tmp_path):
    input_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    start = datetime.date(2023, 11, 1)
    dated_emails = [row for row in read_table(input_dir, "emails") if row["sent_utc"]]
    daily_counts = Counter(
        (row["sent_utc"].date() - start).days for row in dated_emails
    )
    baseline = sum(daily_counts[offset] for offset in range(-28, 0)) / 28

    forecast_rows = collect_sorted_tuples(
        models.forecast_daily_volume(spark, input_dir, str(tmp_path / "out"))
    )
    expected = [
        (
            start + datetime.timedelta(offset),
            daily_counts[offset],
            pytest.approx(baseline),
        )
        for offset in range(28)
    ]
    assert [row[:3] for row in forecast_rows] == expected
    [errors] = stored(spark, tmp_path / "out", "errors")
    assert errors["forecast_error"] == pytest.approx(
        np.mean([abs(actual - forecast) for _, actual, _, forecast in forecast_rows])
    )
    assert errors["forecast_error"] < 0.7 * errors["baseline_error"]

    history_dir = write_tables(
        tmp_path,
        {"emails": [row for row in dated_emails if row["sent_utc"].date() < start]},
    )
    assert [
        row[3]
        for row in collect_sorted_tuples(
            models.forecast_daily_volume(spark, history_dir)
        )
    ] == [row[3] for row in forecast_rows]


def test_forecast_is_zero_for_empty_input(spark, empty_dir):
    assert [
        row[1:]
        for row in collect_sorted_tuples(models.forecast_daily_volume(spark, empty_dir))
    ] == [(0, 0, 0)] * 28


def test_cluster_sender_habits(spark, sample_dir, tmp_path):
    hours_by_sender = defaultdict(list)
    for row in read_table(sample_dir, "emails"):
        if row["sent_utc"] and row["from_person_id"] is not None:
            hours_by_sender[row["from_person_id"]].append(row["sent_utc"].hour)
    person_ids, counts, clusters, actual_distances = zip(
        *collect_sorted_tuples(
            models.cluster_sender_habits(spark, sample_dir, str(tmp_path))
        )
    )
    assert dict(zip(person_ids, counts)) == {
        person: len(hours)
        for person, hours in hours_by_sender.items()
        if len(hours) >= 10
    }
    assert set(clusters) == set(range(6))

    profiles = np.array(
        [
            np.bincount(hours_by_sender[person], minlength=24)
            / len(hours_by_sender[person])
            for person in person_ids
        ]
    )
    centroids = np.array(
        [profiles[np.equal(clusters, cluster)].mean(0) for cluster in range(6)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert actual_distances == pytest.approx(
        centroid_distances[range(len(person_ids)), clusters]
    )
    assert np.mean(centroid_distances.argmin(1) == clusters) >= 0.95
    assert (
        np.square(actual_distances).sum()
        <= 0.8 * np.square(profiles - profiles.mean(0)).sum()
    )
    assert all(
        row["mean_profile"] == pytest.approx(centroids[row["cluster"]])
        for row in stored(spark, tmp_path, "clusters")
    )
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert (
            tuple(
                row[2]
                for row in collect_sorted_tuples(
                    models.cluster_sender_habits(spark, sample_dir)
                )
            )
            == clusters
        )


@pytest.mark.parametrize(
    "habits", [[3], [3, 3, 3], [1, 2, 2, 5], [0] * 60 + [1, 2, 3, 4, 5, 6]]
)
def test_cluster_count_matches_distinct_profiles_up_to_k(spark, tmp_path, habits):
    emails = [
        make_email_row(person * 10 + i, NOON.replace(hour=hour), from_person_id=person)
        for person, hour in enumerate(habits)
        for i in range(10)
    ]
    rows = collect_dicts(
        models.cluster_sender_habits(spark, write_tables(tmp_path, {"emails": emails}))
    )
    assert {row["cluster"] for row in rows} == set(range(min(6, len(set(habits)))))
    assert len({(habits[row["person_id"]], row["cluster"]) for row in rows}) == len(
        set(habits)
    )


def test_discover_topics_separates_planted_topics(spark, tmp_path):
    rng = np.random.default_rng(1)
    vocabularies = [
        [f"{stem}{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"]
        for stem in ("law", "pump", "cake")
    ]
    emails = [
        make_email_row(
            email_id, body=" ".join(rng.choice(vocabularies[email_id % 3], 8))
        )
        for email_id in range(300)
    ]
    input_dir = write_tables(
        tmp_path, {"emails": [*emails, make_email_row(300, body="12 the")]}
    )
    *rows, row_without_tokens = collect_sorted_tuples(
        models.discover_topics(spark, input_dir, str(tmp_path / "out"), k=5)
    )
    assert row_without_tokens == (300, None, None, None)
    assert (
        np.mean(
            [
                set(words.split()) <= set(vocabularies[email_id % 3])
                for email_id, _, _, words in rows
            ]
        )
        > 0.95
    )
    assert (
        sum(row["n_emails"] for row in stored(spark, tmp_path / "out", "topics")) == 300
    )


@pytest.mark.parametrize("sizes", [(250, 250, 250, 250), (600, 200, 185, 15)])
def test_discover_topics_handles_balanced_and_skewed_topic_sizes(
    spark, tmp_path, sizes
):
    rng = np.random.default_rng(2)
    true_topics = np.repeat(["law", "pump", "cake", "ship"], sizes)
    bodies = (
        " ".join(
            [
                "regards",
                *(stem + suffix for suffix in rng.choice(list("abcdefghijklmnop"), 9)),
            ]
        )
        for stem in true_topics
    )
    input_dir = write_tables(
        tmp_path,
        {
            "emails": [
                make_email_row(email_id, body=body)
                for email_id, body in enumerate(bodies)
            ]
        },
    )
    for email_id, _, _, words in collect_sorted_tuples(
        models.discover_topics(spark, input_dir, k=4)
    ):
        assert all(word.startswith(true_topics[email_id]) for word in words.split())


def test_link_aliases_disambiguates_people_with_same_name(spark):
    # Synthetic data: each name is shared by two people, who have two addresses each.
    rng = np.random.default_rng(3)
    persons = []
    edges = set()
    for person in range(400):
        first_name = f"{chr(97 + person // 2 % 20)}ana"
        last_name = f"{chr(97 + person // 40)}berg"
        contacts = rng.choice(range(10_000, 16_000), 6, replace=False)
        for person_id, local_part in (
            (2 * person, f"{first_name}.{last_name}"),
            (2 * person + 1, f"u{person}"),
        ):
            persons.append(
                (
                    person_id,
                    f"{first_name} {last_name}",
                    f"{local_part}@d{person_id}.example",
                )
            )
            edges |= {
                (person_id, int(contact), 1)
                for contact in [*rng.choice(contacts, 4, replace=False), 9999]
            }
    edges_df = symmetrize_edges(
        spark.createDataFrame(list(edges), "src long, dst long, weight long")
    )
    identities_df = link_aliases(
        spark.createDataFrame(
            persons, "person_id long, display_name string, email string"
        ),
        edges_df,
    )
    merged_pairs = set(
        collect_sorted_tuples(
            identities_df.filter("identity_id != person_id").select(
                "identity_id", "person_id"
            )
        )
    )
    true_positives = merged_pairs & {
        (person_id, person_id + 1) for person_id in range(0, 800, 2)
    }
    assert (
        len(true_positives) > 0.95 * len(merged_pairs)
        and len(true_positives) > 0.95 * 400
    )


def test_link_aliases_requires_evidence_beyond_matching_name(spark, tmp_path):
    # These names and addresses are synthetic.
    people = [
        ("Jane Doe", "jane.doe@work.example", 0, "correspondent,spelling"),
        ("DOE Q. JANE", "jane_doe@home.example", 0, "correspondent,spelling"),
        ("Dr Jane Doe", "u17@club.example", 0, "correspondent"),
        ("Jane Doe", "jdoe@other.example", 3, ""),
        (None, "77+lists@work.example", 4, "mailbox"),
        ("Sam Roe", "77@work.example", 4, "mailbox"),
        ("Info", "info@work.example", 6, ""),
        ("Info", "info@other.example", 7, ""),
        ("CN=Kim Lee Sales", "kim.lee@work.example", 8, "correspondent,spelling"),
        ("Kim Lee", "kim.lee@home.example", 8, "correspondent,spelling"),
        ("Front Office", "ann.moss@work.example", 10, ""),
        ("Front Office", "bo.nash@work.example", 11, ""),
        ("No Reply", "no-reply@bank.example", 12, ""),
        (None, "no.reply@shop.example", 13, ""),
        (None, "john.smith@a.example", 14, ""),
        (None, "john.smith@b.example", 15, ""),
        ("Al Roy", "kestrel9@a.example", 16, "spelling"),
        ("Roy, Al", "kestrel9@b.example", 16, "spelling"),
        ("Eva Ott", "eott@a.example", 18, "correspondent"),
        ("Eva Ott", "u5@b.example", 18, "correspondent"),
    ]
    friend = 100
    colleague = 101
    help_desk = 102
    bulk_recipients = range(1000, 1300)
    recipients_by_sender = {
        friend: [1, 2, 6, 7, 10, 11, 12, 13],
        colleague: [0, 1],
        help_desk: [0, 3, 8, 9, *bulk_recipients],
    }
    recipients_by_sender |= {
        bulk_sender: [18, 19, *bulk_recipients] for bulk_sender in (103, 104, 105)
    }
    tables = {
        "persons": [
            {"person_id": person_id, "display_name": row[0], "email": row[1]}
            for person_id, row in enumerate(people)
        ],
        "emails": [
            make_email_row(sender, from_person_id=sender)
            for sender in recipients_by_sender
        ],
        "email_recipients": [
            {"email_id": sender, "person_id": person, "recipient_type": "to"}
            for sender, recipients in recipients_by_sender.items()
            for person in recipients
        ],
    }
    sizes = Counter(row[2] for row in people)
    expected = [
        (person_id, email, name, identity, sizes[identity], evidence)
        for person_id, (name, email, identity, evidence) in enumerate(people)
    ]
    assert (
        collect_sorted_tuples(
            models.link_aliases(spark, write_tables(tmp_path, tables))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [(models.link_aliases, "persons"), (models.discover_topics, "emails")],
)
def test_preserves_all_input_rows(spark, data_dir, job, table):
    keys = sorted(next(iter(row.values())) for row in read_table(data_dir, table))
    assert [row[0] for row in collect_sorted_tuples(job(spark, data_dir))] == keys


@pytest.mark.parametrize(
    "job",
    [
        models.classify_automatic_mail,
        models.rank_relevant_mail,
        models.suggest_recipients,
        models.cluster_sender_habits,
        models.discover_topics,
        models.link_aliases,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
