"""Tests that token counts match full-text encoding regardless of lookup table or cache contents."""

import os
import random
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from courtledger.llm import queries
from courtledger.llm.pre_tokens import load_pre_tokenizer
from courtledger.llm.token_counts import count_tokens
from courtledger.llm.workers import MAX_CACHE_KEY_LENGTH, BoundedCache, iter_slices
from tests.compare import to_multiset, physical_plan, rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    assert_multisets_equal,
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_numbered_documents,
)

TOKENIZER_FILES = [queries.TOKENIZER_FILE, "byte_bpe_50k.json", "word_bpe_49k.json"]

_FRAGMENTS = [
    " ",
    " ",
    "  ",
    " " * 17,
    "\n",
    "\r",
    "\t",
    "▁",
    "the",
    "ing",
    "É",
    "ﬁ",
    "42",
    ";",
]
_FRAGMENTS += [
    "日本",
    "\N{GRINNING FACE}",
    "\x00",
    "'s",
    "<s>",
    "</s>",
    "<unk>",
    "<|endoftext|>",
]


def _tokenizer_path(filename: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], filename)


def _make_reference_token_counter(filename: str):
    if filename.endswith(".model"):
        model = SentencePieceProcessor(model_file=str(_tokenizer_path(filename)))
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(str(_tokenizer_path(filename)))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def _generate_random_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(_FRAGMENTS, k=rng.randrange(12))) for _ in range(count)]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_pre_token_lengths_sum_to_token_count(name):
    pre_tokenizer = load_pre_tokenizer(
        _tokenizer_path(name).suffix, _tokenizer_path(name).read_bytes()
    )
    reference_count = _make_reference_token_counter(name)
    texts = _generate_random_texts(3000)
    split_texts = pre_tokenizer.split(pa.array(texts, pa.binary())[1:]).to_pylist()
    pre_tokens_by_text = {
        text: pre_tokens
        for text, pre_tokens in zip(texts[1:], split_texts)
        if pre_tokens
    }
    assert len(pre_tokens_by_text) > 1500
    for text, pre_tokens in pre_tokens_by_text.items():
        assert sum(map(pre_tokenizer.length, pre_tokens)) == reference_count(text), text


@pytest.mark.parametrize(
    ("name", "sizes"),
    [
        (TOKENIZER_FILES[0], {}),
        (TOKENIZER_FILES[0], {"table_entries": 3, "cache_entries": 2}),
        (TOKENIZER_FILES[1], {}),
    ],
)
def test_edge_case_counts_match_full_text_encoding(spark, name, sizes):
    docs = EDGE_CASE_DOCUMENTS + make_numbered_documents(_generate_random_texts(200))
    reference_count = _make_reference_token_counter(name)
    actual = count_tokens(
        create_documents_df(spark, docs), _tokenizer_path(name), **sizes
    ).toArrow()
    expected = [
        (doc_id, len((text or "").encode()), reference_count(text))
        for doc_id, text, *_ in docs
    ]
    assert_multisets_equal(
        rows(actual, "doc_id", "n_bytes", "n_tokens"), to_multiset(*expected)
    )
    assert_conflicting_columns_preserved(actual, "n_tokens")


def test_empty_input_returns_no_rows_and_counting_avoids_shuffle(spark):
    assert not rows(
        count_tokens(
            create_documents_df(spark, []), _tokenizer_path(TOKENIZER_FILES[0])
        )
    )
    counts_df = count_tokens(
        create_documents_df(spark, make_numbered_documents([None])),
        _tokenizer_path(TOKENIZER_FILES[0]),
    )
    assert "Exchange" not in physical_plan(counts_df) and rows(
        counts_df, "n_tokens"
    ) == to_multiset((0,))


@pytest.mark.parametrize("partitions", [1, 20])
def test_lookup_table_is_sampled_from_entire_corpus(spark, partitions):
    ordered_df = spark.range(0, 40_000, numPartitions=partitions).selectExpr(
        "concat(if(id < 5000, ' some words ', ' andere Worte '),"
        " translate(string(id), '0123456789', 'abcdefghij')) AS text"
    )
    sc = spark.sparkContext
    with patch.object(sc, "broadcast", wraps=sc.broadcast) as broadcast_spy:
        count_tokens(ordered_df, _tokenizer_path(TOKENIZER_FILES[1]), table_entries=2)
    broadcast_values = [call.args[0] for call in broadcast_spy.call_args_list]
    (lookup_table,) = (
        value["table"] for value in broadcast_values if isinstance(value, dict)
    )
    # This tokenizer encodes a leading space as "Ġ".
    reference_count = _make_reference_token_counter(TOKENIZER_FILES[1])
    expected = [
        (f"Ġ{word}".encode(), reference_count(f" {word}"))
        for word in ("andere", "Worte")
    ]
    assert to_multiset(*zip(*lookup_table.to_pydict().values())) == to_multiset(
        *expected
    )


def test_token_counts_job_flags_long_documents(spark, sample_archive):
    reference_count = _make_reference_token_counter(TOKENIZER_FILES[0])
    texts = rows(
        spark.read.parquet(f"{sample_archive}/documents.parquet"), "doc_id", "text"
    )
    expected = to_multiset(
        *(
            (doc_id, reference_count(text), reference_count(text) > 4096)
            for doc_id, text in texts
        )
    )
    actual = rows(
        queries.token_counts(spark, sample_archive), "doc_id", "n_tokens", "over_limit"
    )
    assert_multisets_equal(actual, expected)


def test_iter_slices_batches_by_size_without_splitting_texts():
    texts = pa.array([b"a" * (size_mib << 20) for size_mib in (1, 1, 1, 9, 0, 3, 3)])
    batches = list(iter_slices([texts]))
    assert pa.concat_arrays(batches) == texts and [len(batch) for batch in batches] == [
        3,
        3,
        1,
    ]


def test_cache_respects_entry_and_key_length_limits():
    cache = BoundedCache(len, entries=3)
    assert [cache["a" * length] for length in (1, 2, 3, 4, 500)] == [1, 2, 3, 4, 500]
    assert len(cache) <= 3 and max(map(len, cache)) <= MAX_CACHE_KEY_LENGTH


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match=".tiktoken"):
        load_pre_tokenizer(".tiktoken", b"")
