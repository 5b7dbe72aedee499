"""Turn raw documents into packed training sequences in five stages, materializing the output of each.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes
the full output of the previous stage. All but the last preserve their input columns. Each handles empty input,
nulls in any column, texts of any length, duplicate rows and extra columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from broadsheet.llm.decontamination import drop_contaminated
from broadsheet.llm.jaccard_join import drop_near_duplicates
from broadsheet.llm.language import fit_language_model, keep_languages
from broadsheet.llm.packing import pack_documents
from broadsheet.llm.queries import TOKENIZER, corpus_table
from broadsheet.llm.secret_scan import redact_secrets
from broadsheet.session import build_session
from broadsheet.sources.scratch import scratch_folder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on rows with a ``lang`` label, and drop texts that clearly match no known language.

    Supports arbitrary labels, up to thousands of them. Texts that are null or contain no letters are also dropped.
    If no row has a ``lang``, only those texts are dropped.
    """
    return keep_languages(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest ID in each group and one copy of identical rows.

    Rows with no words or a null ID are retained.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` table item, however short. Null and empty texts are retained."""
    return drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except widely copied examples, and update ``n_chars`` if present. No rows are dropped."""
    return redact_secrets(docs, length_column="n_chars")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, treating null text as empty, and return its chunks with their IDs and positions."""
    return pack_documents(docs, TOKENIZER)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to shared scratch space."""
    docs = corpus_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        output_dir = scratch_folder(spark, stage_name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_dir)
        docs = spark.read.parquet(output_dir)
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the packed output as Parquet."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.target)


if __name__ == "__main__":
    main()
