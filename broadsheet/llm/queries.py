"""Predefined corpus queries over the ``documents``, ``pages``, ``benchmark`` and ``labels`` Parquet tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm.decontamination import find_contamination
from broadsheet.llm.fill_in_middle import fill_in_middle, restore_text
from broadsheet.llm.fingerprint_edits import measure_edit_similarity
from broadsheet.llm.jaccard_join import jaccard_join
from broadsheet.llm.language import fit_language_model, identify_languages
from broadsheet.llm.packing import pack_documents
from broadsheet.llm.periodic_runs import RunOptions, collapse_runs
from broadsheet.llm.quality import fit_quality_model, score_quality
from broadsheet.llm.secret_scan import DETECTORS, EXAMPLE, LIVE, scan_secrets
from broadsheet.llm.sharding import ShardTable, assign_shards
from broadsheet.llm.substring_dedup import DedupOptions, remove_repeated_passages
from broadsheet.llm.token_counts import count_tokens
from broadsheet.llm.warc import read_records
from broadsheet.llm.warc_writer import (
    ArchiveOptions,
    build_page_inventory,
    write_archives,
)
from broadsheet.operators.sizing import ensure_parallelism
from broadsheet.sources.scratch import scratch_folder

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SHARDS = 64


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _load_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(corpus_table(spark, data_dir, "documents"), "doc_id")


def _is_held_out() -> Column:
    """Flag the third of the documents that is held out from training to evaluate model accuracy."""
    return F.expr("crc32(string(doc_id)) % 3 = 1").alias("held_out")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full matches as ``kind:start:end``, a digest of the conclusive ones, and match counts."""

    def format_spans(secrets: Column | str) -> Column:
        fields = ("match_start", "detector", "kind", "end")
        spans = F.sort_array(
            F.transform(
                secrets, lambda s: F.struct(*(s[name].alias(name) for name in fields))
            )
        )
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["match_start"], s["end"])
            ),
            ",",
        )

    def count_matches(field: str, value: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda secret: secret[field] == value))
            .cast("bigint")
            .alias(f"n_{value}")
        )

    kinds = [detector.kind for detector in DETECTORS if detector.conclusive]
    return scan_secrets(corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_matches("kind", kind) for kind in kinds),
        F.sha2(
            format_spans(
                F.filter("secrets", lambda secret: secret["kind"].isin(kinds))
            ),
            256,
        ).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        count_matches("verdict", LIVE),
        count_matches("verdict", EXAMPLE),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_join(corpus_table(spark, data_dir, "documents"), count_links=False)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 64 shards by its ID."""
    return assign_shards(
        corpus_table(spark, data_dir, "documents"), ShardTable.numbered(SHARDS)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, then read them back to report each page's records and revisit target."""
    archive_dir = scratch_folder(spark, "archives")
    write_archives(
        corpus_table(spark, data_dir, "pages"),
        archive_dir,
        ArchiveOptions(datetime.now(timezone.utc)),
    )
    return build_page_inventory(read_records(spark, archive_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token ID checksum."""
    return pack_documents(
        corpus_table(spark, data_dir, "documents"), TOKENIZER
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each text's fingerprint with those of an edited copy (last quarter replaced) and of the next text."""
    return measure_edit_similarity(
        corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        *("doc_id", "n_chars", "sha2(edited, 256) AS edited_sha256"),
        *("fingerprint", "edited_fingerprint", "near_edited", "near_next"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the matched item and the amount of overlap."""
    return find_contamination(
        corpus_table(spark, data_dir, "documents"),
        corpus_table(spark, data_dir, "benchmark"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble fitted on the training split."""
    train_labels = corpus_table(spark, data_dir, "labels").where(~_is_held_out())
    model = fit_quality_model(corpus_table(spark, data_dir, "documents"), train_labels)
    scored = score_quality(_load_repartitioned_documents(spark, data_dir), model)
    return scored.select("doc_id", _is_held_out(), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    model = fit_language_model(
        corpus_table(spark, data_dir, "documents").where(~_is_held_out())
    )
    predictions = identify_languages(
        _load_repartitioned_documents(spark, data_dir), model
    )
    return predictions.select("doc_id", _is_held_out(), "lang_pred", "score")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    return count_tokens(
        _load_repartitioned_documents(spark, data_dir), TOKENIZER
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 35+ words and return each document's word counts and a digest of what remains."""
    cleaned = remove_repeated_passages(
        corpus_table(spark, data_dir, "documents"), DedupOptions(keep_spacing=False)
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repeated run, and digests of all runs and the collapsed text.

    Ties for the most repeated run are broken by earliest start, then by shortest period.
    """
    has_more_repeats = "run.length * best.period > best.length * run.period"
    run_lines = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    return (
        collapse_runs(docs.select("doc_id", "text"), RunOptions(keep_spacing=False))
        .withColumn(
            "best",
            F.expr(
                f"aggregate(runs, get(runs, 0), (best, run) -> IF({has_more_repeats}, run, best))"
            ),
        )
        .selectExpr(
            *(
                "doc_id",
                "bigint(size(runs)) AS n_runs",
                "best.start",
                "best.length",
                "best.period",
            ),
            "1000 * best.length DIV best.period AS exponent_milli",
            f"sha2(array_join({run_lines}, ''), 256) AS runs_sha256",
            "sha2(coalesce(text, ''), 256) AS collapsed_sha256",
        )
    )


def middles_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split points and digests of the transformed and restored text."""
    return fill_in_middle(
        _load_repartitioned_documents(spark, data_dir).fillna({"text": ""})
    ).select(
        *(
            "doc_id",
            F.col("n_units").alias("n"),
            "form",
            "prefix_chars",
            "middle_chars",
        ),
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("text"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )
