"""Test that pre-token caching and lookup tables match the tokenizer libraries' output exactly."""

from __future__ import annotations

import os
import random
import subprocess
import sys
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from broadsheet.llm import queries, span_table, tokenization
from broadsheet.llm.ragged import Ragged
from broadsheet.llm.token_counts import count_tokens, build_length_table
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import to_multiset, data_dir, physical_plan

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u3000\0\x7f'.,!<|>sta1é²张𠮷",
    *("  ", "'ll", "<|endoftext|>", "<|endof"),
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=20
).map("".join)
# The first word is crafted to collide with " the" under an invertible hash function.
ADVERSARIAL_TEXTS = ["jliwZCjetOsm5Ygu and more", *["over the hill and the sea"] * 39]


@cache
def library_encoder(name=queries.TOKENIZER):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def caching_encoder():
    return tokenization.worker_encoder(
        tokenization.TokenizerFile.load(queries.TOKENIZER)
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_pre_tokenization_preserves_token_ids(texts):
    assert [row.tolist() for row in caching_encoder().ids(pa.array(texts))] == list(
        map(library_encoder(), texts)
    )


def test_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(tokenization, "_CACHE_SLOTS", 16)
    monkeypatch.setattr(tokenization, "_CACHE_BYTES", 400)
    encoder = tokenization.worker_encoder.__wrapped__(
        tokenization.TokenizerFile.load(queries.TOKENIZER)
    )
    for text in (generate_text(random.Random(seed), seed % 90) for seed in range(200)):
        assert encoder.ids(pa.array([text])).values.tolist() == library_encoder()(text)


def lookup_pieces(table, pieces):
    return table.lookup(
        span_table.Spans.of(Ragged.from_texts(pa.array(pieces)))
    ).tolist()


def test_token_ids_are_correct_when_all_pre_token_hashes_collide(monkeypatch):
    monkeypatch.setattr(span_table, "mix", np.zeros_like)
    encoder = tokenization.worker_encoder.__wrapped__(
        tokenization.TokenizerFile.load(queries.TOKENIZER)
    )
    rng = random.Random(2)
    word = " internationalisation"
    variants = [
        word,
        *(f"{word[:i]}q{word[i + 1 :]}" for i in range(1, len(word))),
        word[:8],
        word[:9],
        " a",
        " a\0",
    ]
    for text in [
        *ADVERSARIAL_TEXTS,
        *rng.choices(variants, k=300),
        *(generate_text(rng, 30) for _ in range(50)),
    ]:
        assert encoder.ids(pa.array([text])).values.tolist() == library_encoder()(text)


def test_slot_collision_keeps_only_most_frequent_pre_token(monkeypatch):
    pieces = ["a long pre-token.", "a long pre-token!", "a long pre", "the"]
    piece_counts = pa.table(
        {
            "piece": [*pieces, pieces[0]],
            "length": [3, 4, 5, 6, 3],
            "count": [2, 3, 1, 1, 2],
        }
    )
    assert lookup_pieces(build_length_table(piece_counts, 1024), [*pieces, "new"]) == [
        3,
        4,
        5,
        6,
        0,
    ]
    monkeypatch.setattr(span_table, "mix", np.zeros_like)
    assert lookup_pieces(build_length_table(piece_counts, 1024), [*pieces, "new"]) == [
        3,
        0,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("table_slots", [4, 1 << 19])
def test_crafted_hash_collision_does_not_affect_counts(spark, table_slots):
    counts_df = count_tokens(
        documents(spark, enumerate(ADVERSARIAL_TEXTS)),
        queries.TOKENIZER,
        table_slots=table_slots,
    )
    assert [row.n_tokens for row in counts_df.collect()] == [
        len(library_encoder()(text)) for text in ADVERSARIAL_TEXTS
    ]


def test_operators_import_without_optional_dependencies():
    block_imports = "import sys; sys.modules.update(sentencepiece=None, tokenizers=None, ahocorasick=None)"
    command = [sys.executable, "-c", f"{block_imports}; import broadsheet.llm.queries"]
    subprocess.run(command, check=True, cwd=Path(queries.__file__).parents[2])


@pytest.mark.parametrize(
    "name", [queries.TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_handles_edge_case_rows(spark, name):
    texts = [
        None,
        "",
        "same",
        "same",
        "a<|endoftext|> <s>",
        *["𠮷" * 300] * 3,
        generate_text(random.Random(1), 90_000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    )
    counts_df = count_tokens(docs_df.withColumn("n_tokens", docs_df.lang), name)
    assert "Exchange" not in physical_plan(counts_df) and to_multiset(
        counts_df.drop("n_tokens")
    ) == to_multiset(docs_df)
    assert [row.n_tokens for row in counts_df.collect()] == [
        len(library_encoder(name)(text or "")) for text in texts
    ]


def test_counts_match_library_on_generated_documents(spark):
    source_dir, expected = data_dir("sf0.01"), []
    for doc_id, text, *_ in queries.corpus_table(
        spark, source_dir, "documents"
    ).collect():
        expected.append(
            (
                doc_id,
                len(text.encode()),
                count := len(library_encoder()(text)),
                count > 512,
            )
        )
    assert to_multiset(queries.token_counts(spark, source_dir)) == to_multiset(expected)


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    counts_df = count_tokens(
        spark.sql("SELECT string(X'61FF62') AS text"), queries.TOKENIZER
    )
    assert counts_df.select("n_tokens").first()[0] == len(library_encoder()("a\ufffdb"))


def test_handles_empty_table_and_rejects_unknown_tokenizer_format(spark):
    assert count_tokens(documents(spark, []), queries.TOKENIZER).collect() == []
    with pytest.raises(ValueError, match="neither"):
        count_tokens(documents(spark, []), "ranks.tiktoken")
