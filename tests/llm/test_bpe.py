"""Test BPE token ids and decoded text against the `tokenizers` library."""

import hashlib
import json
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from mailframe.llm import bpe, jobs
from mailframe.llm.bpe_trie import TrieEncoder, iter_trie_branches
from tests.support import assert_rows_equal, collect_sorted_tuples


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request):
    return jobs.get_tokenizer_path(request.param)


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_round_trip_job_matches_reference_tokenizer(spark, sample_dir, sample_docs):
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path(jobs.WORD_TOKENIZER))
    expected = []
    for doc in sample_docs:
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        hashes = {
            "ids_sha256": hashlib.sha256(pack_token_ids(ids)),
            "decoded_sha256": hashlib.sha256(decoded),
        }
        expected.append(
            doc
            | {"n_tokens": len(ids)}
            | {name: value.hexdigest() for name, value in hashes.items()}
        )
    assert_rows_equal(jobs.bpe_round_trip(spark, sample_dir), expected)


def test_edge_cases_match_reference_tokenizer_and_preserve_columns(
    odd_docs, odd_rows, vocabulary
):
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = []
    for doc_id, text in odd_rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append(
            {
                "doc_id": doc_id,
                "ids": ids,
                "decoded": tokenizer.decode(ids, skip_special_tokens=False),
            }
        )
    result_df = bpe.decode(bpe.encode(odd_docs, vocabulary), vocabulary)
    assert result_df.columns == odd_docs.columns
    assert_rows_equal(result_df.select("doc_id", "ids", "decoded"), expected)
    for packed_df in (
        bpe.round_trip(odd_docs, vocabulary),
        bpe.decode(bpe.encode(odd_docs, vocabulary, True), vocabulary),
    ):
        assert_rows_equal(
            packed_df.select("doc_id", "ids", "decoded"),
            [row | {"ids": pack_token_ids(row["ids"])} for row in expected],
        )


def test_latin_characters_and_random_strings_match_reference_tokenizer(vocabulary):
    rng = random.Random(1)
    fragments = [
        *"ab'stAé1.!  \n\t\xa0  \x85\x1f́Σİ",
        "<|endoftext|>",
        "'ll",
        "ing",
        "aaa",
    ]
    texts = [
        f"a{chr(code)}b {chr(code)}1{chr(code)}. {chr(code)}  x"
        for code in [*range(0x400), *range(0x2000, 0x2070)]
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)]
    tokenizer = Tokenizer.from_file(vocabulary)
    encoder = bpe.Encoder(json.loads(Path(vocabulary).read_text()))
    actual = encoder.encode(pa.array(texts).cast(pa.binary())).to_pylist()
    assert actual == [
        pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoder_matches_sequential_merges(seed):
    rng = random.Random(seed)
    vocab = ["a", "b", "c"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(range(len(vocab)), k=2)
        if (merged := vocab[left] + vocab[right]) not in vocab and len(merged) < 7:
            merges.append((left, right, len(vocab)))
            vocab.append(merged)

    def apply_merges(word):
        tokens = "".join(chr(vocab.index(symbol)) for symbol in word)
        for left, right, token in merges:
            tokens = tokens.replace(chr(left) + chr(right), chr(token))
        return list(map(ord, tokens))

    words = ["".join(rng.choices(vocab, k=rng.randrange(6))) for _ in range(500)]
    encoder = TrieEncoder(dict(enumerate("abc")), merges)
    assert dict(encoder.encode(words)) == {word: apply_merges(word) for word in words}


def test_trie_branches_report_common_prefix_lengths():
    assert list(iter_trie_branches(["tea", "to", "ten", "tea", "tent"])) == [
        ("tea", 0),
        ("ten", 2),
        ("tent", 3),
        ("to", 1),
    ]


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    encoded_df = spark.sql(
        "SELECT * FROM VALUES (1, NULL), (2, array(0, NULL, 999999, 1)) AS ids(doc_id, ids)"
    )
    expected_text = Tokenizer.from_file(vocabulary).decode([0, 1])
    assert collect_sorted_tuples(bpe.decode(encoded_df, vocabulary).drop("ids")) == [
        (1, ""),
        (2, expected_text),
    ]


def test_rejects_unsupported_tokenizer(odd_docs, vocabulary, tmp_path):
    unsupported_path = tmp_path / "tokenizer.json"
    unsupported_path.write_text(
        json.dumps(
            json.loads(Path(vocabulary).read_text()) | {"normalizer": {"type": "NFKC"}}
        )
    )
    with pytest.raises(ValueError, match="normalizer"):
        bpe.encode(odd_docs, str(unsupported_path))
