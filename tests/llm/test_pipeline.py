"""End-to-end tests that run the corpus pipeline stages in order."""

from __future__ import annotations

import random

import corpus_pipeline
from broadsheet.sources.scratch import materialize
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import validate_and_get_fill_ratio
from tests.support import to_multiset, make_df


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    rng = random.Random(10)
    benchmark_text = generate_text(rng, 30)
    make_df(spark, [(1, benchmark_text)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    clean = [
        (doc_id, generate_text(rng, 90, lang), lang, "site")
        for doc_id, lang in enumerate([*SYLLABLES] * 15)
    ]
    clean += [(None, generate_text(rng, 50)), (70, generate_text(rng, 60_000, "de"))]
    no_language = [(100, None, "en"), (101, ""), (102, "12 345")]
    duplicates = [
        clean[0],
        (110, clean[1][1].upper().lower(), "de"),
        (111, f"{clean[2][1]} eau", "fr"),
    ]
    contaminated = [
        (
            120,
            f"{generate_text(rng, 400)} {benchmark_text} {generate_text(rng, 400)}",
            "en",
        )
    ]
    # The password is a dummy test value.
    raw_text, masked_text = (
        f"{generate_text(random.Random(11), 50)} password={value}"
        for value in ("x9Kq2LmZ7vB", "<SECRET>")
    )
    with_secret = [(130, raw_text, "en", None, len(raw_text))]
    masked = [(130, masked_text, "en", None, len(masked_text))]

    def make_docs(rows):
        return with_conflicting_columns(documents(spark, rows))

    docs = make_docs(clean + with_secret + contaminated + duplicates + no_language)
    expected_by_stage = [
        clean + with_secret + contaminated + duplicates,
        clean + with_secret + contaminated,
        clean + with_secret,
        clean + masked,
    ]
    for (_, stage), rows in zip(
        corpus_pipeline.STAGES[:-1], expected_by_stage, strict=True
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.dtypes == make_docs(rows).dtypes and to_multiset(
            docs
        ) == to_multiset(make_docs(rows))
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).selectExpr(
        "*", "crc32(ids) AS ids_crc32"
    )
    assert (
        validate_and_get_fill_ratio(
            pieces.collect(), [row[:2] for row in clean + masked], 2048
        )
        > 0.98
    )


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
