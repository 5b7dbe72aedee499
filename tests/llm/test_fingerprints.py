"""Test that Order MinHash matches a reference implementation and that its similarity tracks edit distance."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from fractions import Fraction
from heapq import nsmallest
from statistics import mean

import pytest
from pyspark.sql import functions as F

from broadsheet.llm.fingerprint_edits import partition_by_range, measure_edit_similarity
from broadsheet.llm.fingerprints import CHARACTERS, OrderMinHash, add_fingerprints
from broadsheet.llm.queries import corpus_table, edited_fingerprints
from broadsheet.session import session_settings
from tests.llm.corpus import documents, edited, with_conflicting_columns, words
from tests.llm.spark_hashes import murmur3, xxhash64
from tests.support import to_multiset, data_dir, make_df, physical_plan


def reference_fingerprint(text):
    """Yield the 32 hashes of a fingerprint, one per rotation of the hash ring.

    Each combines, in text order, the two occurrence-indexed bigrams with the lowest rotated hashes.
    """
    tokens = re.findall(r"(?a)[^\s\u2E80-\uD7FF]+|\S", text)
    occurrences = Counter()
    kmer_hashes = []
    kmers = [tuple(tokens[i : i + 2]) for i in range(max(len(tokens) - 1, 1))]
    for kmer in kmers:
        kmer_hashes.append(murmur3(murmur3(*kmer) << 32 | occurrences[kmer]) + 2**31)
        occurrences[kmer] += 1
    for rotation in range(0, 2**32, 2**27):
        min_hashes = nsmallest(
            2, (((value - rotation) % 2**32, i) for i, value in enumerate(kmer_hashes))
        )
        positions = sorted(i for _, i in (min_hashes * 2)[:2])
        yield f"{xxhash64(*(xxhash64(*kmers[i]) for i in positions)) % 2**64 >> 32:08X}"


def reference_query_rows(rows):
    """Yield the expected output of ``edited_fingerprints`` for ``(doc_id, text)`` rows."""
    rows = [(doc_id, text or "") for doc_id, text in rows]
    rows.sort(
        key=lambda row: (row[0] is not None, row[0] or 0, xxhash64(row[1]) % 2**64)
    )
    for (doc_id, text), (_, next_text) in zip(rows, rows[1:] + rows[:1]):
        edited_text = text[: len(text) - len(text) // 4] + next_text[: len(text) // 4]
        fingerprint, *other_fingerprints = (
            list(reference_fingerprint(variant))
            for variant in (text, edited_text, next_text)
        )
        similarities = (
            sum(map(str.__eq__, fingerprint, other)) / 32
            for other in other_fingerprints
        )
        digest = hashlib.sha256(edited_text.encode()).hexdigest()
        yield doc_id, len(text), digest, "".join(fingerprint), "".join(
            other_fingerprints[0]
        ), *similarities


def compute_similarities(spark, pairs, minhash=OrderMinHash()):
    fingerprints = make_df(spark, pairs, "a string, b string").select(
        *(minhash.fingerprint(F.col(name)).alias(name) for name in "ab")
    )
    return [
        row[0]
        for row in fingerprints.select(
            minhash.likeness(F.col("a"), F.col("b"))
        ).collect()
    ]


def reference_similarity(left_tokens, right_tokens, rng, num_permutations=400):
    """Estimate Order MinHash similarity using independent random permutations.

    Return the fraction of permutations in which the two lowest-ranked occurrence-indexed bigrams match in text order.
    """

    def index_bigrams(tokens):
        occurrences = Counter()
        return [
            (kmer, occurrences.update([kmer]) or occurrences[kmer])
            for kmer in zip(tokens, tokens[1:])
        ]

    bigram_lists = [index_bigrams(left_tokens), index_bigrams(right_tokens)]
    match_count = 0
    for _ in range(num_permutations):
        ranks = {kmer: rng.random() for bigrams in bigram_lists for kmer in bigrams}
        left_sketch, right_sketch = (
            sorted(sorted(bigrams, key=ranks.get)[:2], key=bigrams.index)
            for bigrams in bigram_lists
        )
        match_count += left_sketch == right_sketch
    return match_count / num_permutations


TEXT_MUTATIONS = {
    "none": lambda rng, tokens: tokens,
    "few_edits": lambda rng, tokens: edited(rng, tokens, 3),
    "many_edits": lambda rng, tokens: edited(rng, tokens, 20),
    "halves_swapped": lambda rng, tokens: tokens[50:] + tokens[:50],
    "said_twice": lambda rng, tokens: tokens + tokens,
    "unrelated": lambda rng, tokens: words(rng, 100),
}


@pytest.mark.parametrize("change", TEXT_MUTATIONS)
def test_similarity_approximates_independent_permutations(spark, change):
    rng = random.Random(4)
    pairs = [
        (tokens, TEXT_MUTATIONS[change](rng, tokens))
        for tokens in (words(rng, 100) for _ in range(60))
    ]
    expected = mean(reference_similarity(*pair, rng, 60) for pair in pairs)
    assert mean(
        compute_similarities(spark, [tuple(map(" ".join, pair)) for pair in pairs])
    ) == pytest.approx(expected, abs=0.04)
    assert expected < 0.6 or change in ("none", "few_edits")


def test_texts_without_spaces_are_compared_by_character(spark):
    rng = random.Random(5)
    cjk_text = "".join(map(chr, rng.choices(range(0x4E00, 0x4F00), k=400)))
    dna_sequence = "".join(rng.choices("ACGT", k=400))
    char_minhash = OrderMinHash(8, 2, 64, CHARACTERS)
    assert 0.6 < compute_similarities(spark, [(cjk_text, cjk_text[:380])])[0] < 1
    assert (
        0.6
        < compute_similarities(
            spark, [(dna_sequence, dna_sequence[:380])], char_minhash
        )[0]
        < 1
    )


def test_handles_edge_case_rows(spark):
    long_text = "again " * 100_000
    texts = [
        None,
        "",
        " \n",
        "one",
        "one",
        "one  two",
        "one two",
        "two one",
        long_text,
        long_text + "and at last " * 30_000,
    ]
    docs = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    fingerprinted_df = add_fingerprints(docs.withColumn("fingerprint", docs.lang))
    assert "Python" not in physical_plan(fingerprinted_df) and to_multiset(
        fingerprinted_df.drop("fingerprint")
    ) == to_multiset(docs)
    fingerprints = [row.fingerprint for row in fingerprinted_df.collect()]
    assert [fingerprints.index(value) for value in fingerprints] == [
        0,
        0,
        0,
        3,
        3,
        5,
        5,
        7,
        8,
        9,
    ]
    assert (
        set(map(len, fingerprints)) == {256}
        and add_fingerprints(documents(spark, [])).collect() == []
    )


def test_generated_corpus_and_edge_case_ids_match_reference_without_python_workers(
    at_scale, tmp_path
):
    rows = (
        corpus_table(at_scale, data_dir("sf0.001"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows += [
        (-(2**63), "𠮷张" * 9),
        (-7, None),
        (-5, ""),
        (2**62 + 1, "one"),
        (2**63 - 1, "the last one wraps"),
    ]
    rows += [
        (None, "no id at all"),
        (None, "nor has this one"),
        (3, "a second text of one id"),
    ]
    rows += [(4, "same row")] * 40
    documents(at_scale, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = edited_fingerprints(at_scale, str(tmp_path))
    plan = physical_plan(actual)
    assert (
        not re.search("Python|Arrow|ExistingRDD", plan) and plan.count("Exchange") == 1
    )
    assert to_multiset(actual) == to_multiset(
        expected := list(reference_query_rows(rows))
    )
    assert (
        mean(
            edited_similarity > next_similarity
            for doc_id, *_, edited_similarity, next_similarity in expected
            if doc_id != 4
        )
        > 0.9
    )


@pytest.mark.parametrize(
    "doc_id", ["xxhash64(id)", f"id + {2**62}", "IF(id % 3 = 0, 7, id)", "bigint(NULL)"]
)
def test_range_partitions_are_balanced_for_any_id_distribution(spark, tmp_path, doc_id):
    spark.range(20_000).selectExpr(
        f"{doc_id} AS doc_id", "'same' AS text"
    ).write.parquet(f"{tmp_path}/texts")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        partitioned_rows = (
            partition_by_range(spark.read.parquet(f"{tmp_path}/texts"))
            .select(F.spark_partition_id(), "guest")
            .collect()
        )
    primary_counts, replica_counts = (
        Counter(
            partition_id
            for partition_id, is_replica in partitioned_rows
            if is_replica == flag
        )
        for flag in (False, True)
    )
    assert (
        primary_counts.total() == 20_000
        and max(primary_counts.values()) < 2 * 400
        and replica_counts == Counter(range(50))
    )


def test_handles_custom_replaced_share_on_long_text_and_empty_table(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a " * 100_000), (2, "bcdefg")])
    )
    actual = measure_edit_similarity(docs, replaced_share=Fraction(1, 2))
    assert to_multiset(actual.select("edited")) == to_multiset(
        [("a " * 50_000 + "bcdefg",), ("bcda a",)]
    )
    assert measure_edit_similarity(documents(spark, [])).collect() == []
