"""Test jobs against their reference SQL and on empty tables, and check the output of each pipeline stage."""

import itertools
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from mailframe.llm import jobs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    random_prose,
    query_duckdb,
    write_corpus,
)
from tests.support import assert_rows_equal, collect_dicts, collect_sorted_tuples


def count_packed_pieces(sequences_df):
    """Count the occurrences of each (doc_id, piece, tokens) in the packed sequences."""
    return Counter(
        (doc_id, piece, tuple(ids.tolist()))
        for row in collect_dicts(sequences_df)
        for doc_id, piece, ids in zip(
            row["doc_ids"],
            row["pieces"],
            np.split(np.frombuffer(row["ids"], "<u4"), row["offsets"][1:]),
        )
    )


def count_tokenised_pieces(rows):
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path(jobs.WORD_TOKENIZER))
    piece_counts = Counter()
    for doc_id, text in rows:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            jobs.EOS_TOKEN_ID,
        ]
        piece_counts.update(
            (doc_id, *piece) for piece in enumerate(itertools.batched(ids, 4096))
        )
    return piece_counts


@pytest.fixture(scope="module")
def odd_dir(spark, odd_rows, tmp_path_factory):
    documents = [{"doc_id": doc_id, "text": text} for doc_id, text in odd_rows]
    pages = [{"page_id": page_id, "html": html} for page_id, html in odd_rows]
    return write_corpus(
        spark, tmp_path_factory.mktemp("odd"), documents=documents, pages=pages
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("job", [jobs.exact_duplicates, jobs.warc_round_trip])
def test_job_matches_reference_sql(spark, request, job, tables):
    corpus_dir = request.getfixturevalue(tables)
    query = (Path(jobs.__file__).parent / "sql" / f"{job.__name__}.sql").read_text()
    assert_rows_equal(job(spark, corpus_dir), query_duckdb(corpus_dir, query))


@pytest.mark.parametrize(
    "job",
    [
        jobs.bpe_round_trip,
        jobs.personal_data,
        jobs.warc_round_trip,
        jobs.near_duplicates,
        jobs.rule_verdicts,
        jobs.exact_duplicates,
        jobs.packed_sequences,
        jobs.document_lengths,
        jobs.quality_scores,
        jobs.language_model_scores,
        jobs.toxicity_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_pipeline_applies_each_stage(spark, tmp_path):
    rng = random.Random(11)
    texts = {doc_id: random_prose(rng, rng.randrange(60, 600)) for doc_id in range(100)}
    # The low-quality text and the PII are synthetic.
    texts |= {
        doc_id: texts[doc_id - 100].replace(" ", "### ") for doc_id in range(100, 130)
    }
    texts |= {
        200: random_prose(rng, 30_000),
        201: texts[5].replace(" ", "\t "),
        203: texts[6][:200] + " jo@a.example",
    }
    texts |= {202: texts[200] + " more"} | dict(enumerate(EDGE_CASE_TEXTS, 300))
    documents = [
        {"doc_id": doc_id, "text": text, "source": [None, "a"][doc_id % 2]}
        for doc_id, text in texts.items()
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id < 100)} for doc_id in range(0, 130, 2)
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, documents=[*documents, documents[7], {}], labels=[*labels, {}]
    )

    packed_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "stages"))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "stages" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == jobs.read_table(spark, corpus_dir, "documents").dtypes
        for df in stage_dfs
    )
    retained_ids = [
        sorted(row.doc_id for row in df.filter("doc_id < 300").collect())
        for df in stage_dfs
    ]
    assert retained_ids[0] == sorted([*range(100), 7, 200, 201, 202, 203])
    assert retained_ids[1] == [*range(100), 200, 202, 203]
    assert retained_ids[2] == retained_ids[3] == [*range(100), 200, 203]
    final_docs = collect_by_doc_id(stage_dfs[3])
    assert (final_docs[203]["text"], final_docs[203]["n_chars"]) == (
        texts[6][:200] + " [EMAIL]",
        208,
    )
    assert all(final_docs[doc_id]["text"] == texts[doc_id] for doc_id in range(100))
    assert count_packed_pieces(packed_df) == count_tokenised_pieces(
        (doc_id, row["text"]) for doc_id, row in final_docs.items()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_conflicting_columns(
    spark, odd_docs, odd_rows, odd_dir, name, stage
):
    docs_df = odd_docs.selectExpr(
        "*", "STRING(NULL) AS lang", "STRING(NULL) AS source", "0L AS n_chars"
    )
    result_df = stage(spark, docs_df, odd_dir)
    if name == "best_fit_packing":
        assert count_packed_pieces(result_df) == count_tokenised_pieces(odd_rows)
        return
    expected = sorted(odd_rows, key=lambda row: (row[0] is None, row[0]))
    dedup_key_fns = {
        "exact_dedup": lambda text: re.sub(rb"\s+", b" ", text),
        "simhash_near_dedup": lambda text: tuple(text.split()),
    }
    if name in dedup_key_fns:
        expected = {
            dedup_key_fns[name]((text or "").encode()): (doc_id, text)
            for doc_id, text in reversed(expected)
        }.values()
    assert result_df.dtypes == docs_df.dtypes
    assert Counter(
        collect_sorted_tuples(result_df.select("doc_id", "text"))
    ) == Counter(expected)
