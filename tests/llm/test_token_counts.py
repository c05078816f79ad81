"""Check that token counts merged from overlapping chunks match encoding each text in full."""

import pytest
import sentencepiece

from mailframe.llm import jobs, token_counts
from tests.llm.corpus import make_docs_df
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def model_file():
    return jobs.get_tokenizer_path(jobs.PIECE_TOKENIZER)


def expected_token_counts(model_file, rows):
    encode = sentencepiece.SentencePieceProcessor(model_file=model_file).encode
    counts = (
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    )
    return [
        {
            "doc_id": doc_id,
            "n_bytes": n_bytes,
            "n_tokens": n_tokens,
            "over_limit": n_tokens > 4096,
        }
        for doc_id, n_bytes, n_tokens in counts
    ]


def test_job_matches_sentencepiece(spark, sample_dir, sample_docs, model_file):
    rows = [(doc["doc_id"], doc["text"]) for doc in sample_docs]
    assert_rows_equal(
        jobs.document_lengths(spark, sample_dir),
        expected_token_counts(model_file, rows),
    )


@pytest.mark.parametrize(("chunk_bytes", "overlap_bytes"), [(32768, 64), (23, 5)])
def test_edge_case_rows_match_sentencepiece_for_any_chunk_size(
    odd_docs, odd_rows, model_file, chunk_bytes, overlap_bytes
):
    counts_df = token_counts.count_tokens(
        odd_docs, model_file, chunk_bytes, overlap_bytes
    )
    assert_rows_equal(counts_df, expected_token_counts(model_file, odd_rows))


def test_overlaps_widen_only_for_documents_that_fail_to_align(
    spark, model_file, monkeypatch
):
    calls = []
    encode_chunks = token_counts._encode_chunks

    def spy_encode_chunks(texts_df, counter, chunk_bytes, overlap_bytes):
        calls.append((overlap_bytes, sorted(row.doc_id for row in texts_df.collect())))
        return encode_chunks(texts_df, counter, chunk_bytes, overlap_bytes)

    monkeypatch.setattr(token_counts, "_encode_chunks", spy_encode_chunks)
    rows = [
        (1, "plain words " * 300),
        (2, "word " * 180 + "x" + "-" * 300 + " word" * 400),
    ]
    assert_rows_equal(
        token_counts.count_tokens(make_docs_df(spark, rows), model_file, 1000, 20),
        expected_token_counts(model_file, rows),
    )
    assert calls == [(20, [1, 2]), (320, [2])]
