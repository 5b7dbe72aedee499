"""Entity resolution for duplicate client registrations, using probabilistic record linkage (Fellegi and Sunter 1969).

Relatives share contact details and unrelated people share names, so neither is sufficient alone. Shared attributes
add match weight, which is higher for rarer names and for values shared by fewer clients. Name differences incur a
penalty. Both are measured in bits, and a pair matches if its weight exceeds its penalty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.contacts import tokenize_name
from broadsheet.operators.joins import skew_join
from broadsheet.relations.clients import contact_keys, find_connected_groups
from broadsheet.sources.scratch import materialize

# Maximum match weight per evidence kind. Relatives often share all kinds, so each additional kind adds only one bit.
_EVIDENCE_BITS = {"phone": 8, "email": 8, "account": 3}
# Prior: about one client in 2**6 is a duplicate registration.
_PRIOR_BITS = -6
# Minimum denominator for name frequencies, which cannot be estimated reliably from a small table.
_MIN_POPULATION = 100_000

# Name difference penalties. Relatives' names tend to differ at the start or end: Mario and Maria, Jan and Ian.
_SWAPPED_BITS = 4
_SHORTENED_BITS = 5
_RELATIVE_BITS = 12
# Penalty for a typo inside a word, which is higher for shorter words: Tim is not a typo of Tom.
_SLIP_BITS, _SHORT_WORD_BITS = 3, 20

# Evidence kinds whose weight alone cannot exceed any name difference penalty.
_WEAK_EVIDENCE_KINDS = [
    kind
    for kind, bits in _EVIDENCE_BITS.items()
    if bits <= min(_SWAPPED_BITS, _SHORTENED_BITS, _RELATIVE_BITS, _SLIP_BITS)
]

# Sentinel value that the source system uses for an unknown account opening date.
_UNKNOWN_DATE = "DATE '1970-01-01'"
_EVIDENCE_KEYS = ["kind", "contact"]
_EVIDENCE_NAME_KEYS = [*_EVIDENCE_KEYS, "name"]


def _build_match_evidence(
    client_info: DataFrame, client_account: DataFrame
) -> DataFrame:
    """Return one row per named client and shared evidence key, with the match weight in ``bits`` for that ``name``."""
    account_keys = client_account.where(
        f"branch_no IS NOT NULL AND to_date(open_date) != {_UNKNOWN_DATE}"
    ).selectExpr("client_id", "'account'", "concat(branch_no, ' ', to_date(open_date))")
    evidence = materialize(
        contact_keys(client_info).union(account_keys.dropna().distinct()), "evidence"
    )
    shared_keys = (
        evidence.groupBy(_EVIDENCE_KEYS)
        .agg(F.expr("count(*) AS sharers"))
        .where("sharers > 1")
    )
    names = client_info.select(
        "client_id", tokenize_name("client_name").alias("name")
    ).where("name != ''")
    names = materialize(names, "names")
    name_counts = skew_join(
        names, names.groupBy("name").agg(F.expr("count(*) AS namesakes")), ["name"]
    )
    joined = skew_join(
        skew_join(evidence, shared_keys, _EVIDENCE_KEYS),
        name_counts,
        ["client_id"],
        profile=evidence,
    )
    chance_matches = (
        f"(sharers - 1) * namesakes / {max(names.count(), _MIN_POPULATION)}"
    )
    caps = " ".join(
        f"WHEN '{kind}' THEN {bits}" for kind, bits in _EVIDENCE_BITS.items()
    )
    return joined.selectExpr(
        "client_id",
        *_EVIDENCE_KEYS,
        "name",
        f"least(CASE kind {caps} END, {_PRIOR_BITS} - log2({chance_matches})) AS bits",
    )


def _anagram_hash_expr(text: str) -> str:
    return f"aggregate(regexp_extract_all({text}, '[^ ]', 0), 0L, (sum, c) -> sum + shiftright(xxhash64(c), 24))"


def _name_variants_expr(name: str) -> str:
    """Return SQL for a name's anagram hashes: in full, with one letter deleted, or with one word as an initial."""
    deletions = f"array('') || split({name}, '') || transform(split({name}, ' '), word -> substring(word, 2))"
    variant_hashes = (
        f"transform({deletions}, part -> whole - {_anagram_hash_expr('part')})"
    )
    return f"array_distinct(flatten(transform(array({_anagram_hash_expr(name)}), whole -> {variant_hashes})))"


def _pair_names_by_key(spellings: DataFrame, key: str) -> DataFrame:
    """Self-join on evidence and the SQL blocking ``key``. ``other_name`` sorts after ``name`` by length, then value."""
    left = spellings.selectExpr("*", f"{key} AS key")
    right = left.withColumnsRenamed(
        {"client_id": "other", "name": "other_name", "bits": "other_bits"}
    )
    pairs = left.join(right, [*_EVIDENCE_KEYS, "key"]).drop("key")
    return pairs.where(
        "(char_length(name), name) < (char_length(other_name), other_name)"
    )


def _alike(spellings: DataFrame) -> DataFrame:
    """Return pairs of similar spellings, with one row per shared name variant."""
    return _pair_names_by_key(spellings, f"explode({_name_variants_expr('name')})")


def _find_anagram_pairs(spellings: DataFrame) -> DataFrame:
    """Return the ``_alike`` pairs whose distinct words have the same letters. Only these can have a zero penalty."""
    pairs = materialize(
        _pair_names_by_key(spellings, "letters").drop("letters"), "same_letters"
    )
    return pairs.where(
        f"arrays_overlap({_name_variants_expr('name')}, {_name_variants_expr('other_name')})"
    )


def _with_name_difference(pairs: DataFrame) -> DataFrame:
    """Add ``difference``, the penalty in bits between ``name`` and ``other_name``, which must be at least as long."""

    def unmatched_tokens_expr(name: str, other: str) -> str:
        return f"array_join(array_except(split({name}, ' '), split({other}, ' ')), '')"

    is_anagram = "sort_array(split(short, '')) = sort_array(split(long, ''))"
    is_han_subset = r"short RLIKE '^\\p{IsHan}{3}' AND size(array_except(split(short, ''), split(long, ''))) = 0"
    return pairs.selectExpr(
        "*",
        f"{unmatched_tokens_expr('name', 'other_name')} AS short",
        f"{unmatched_tokens_expr('other_name', 'name')} AS long",
        "char_length(short) = 1 AND startswith(long, short) AND contains(name, ' ') AS is_initial",
        f"""CASE WHEN short = long THEN 0
            WHEN is_initial OR short = '' AND char_length(long) = 1 THEN {_SHORTENED_BITS}
            WHEN left(short, 1) != left(long, 1) THEN {_RELATIVE_BITS}
            WHEN {is_anagram} AND levenshtein(short, long) <= 2 THEN {_SWAPPED_BITS}
            WHEN char_length(short) < char_length(long) AND {is_han_subset} THEN {_SHORTENED_BITS}
            WHEN startswith(short, left(long, char_length(long) - 1)) THEN {_RELATIVE_BITS}
            ELSE levenshtein(short, long) * ({_SLIP_BITS} + {_SHORT_WORD_BITS} / octet_length(long))
        END AS difference""",
    )


def _score_name_pairs(pairs: DataFrame) -> DataFrame:
    # An initial that matches several names on the same contact is ambiguous, so it gets the higher penalty.
    is_ambiguous = "is_initial AND count_if(is_initial) OVER (PARTITION BY kind, contact, name) > 1"
    penalty_expr = f"IF({is_ambiguous}, {_RELATIVE_BITS}, difference) AS against"
    return _with_name_difference(pairs.distinct()).selectExpr(
        "client_id", "other", "kind", "least(bits, other_bits) AS bits", penalty_expr
    )


def _find_candidate_pairs(evidence: DataFrame) -> DataFrame:
    """Return (``client_id``, ``other``) pairs with their evidence ``kind``, weight (``bits``) and penalty (``against``).

    Clients with the same name and evidence key are paired only with the lowest client ID among them. Fuzzy matching
    thus compares only distinct spellings that share a variant, whose count does not grow with clients per contact.

    In a large table nearly all clients share weak evidence by chance. It only affects pairs with no name penalty or
    clients also paired by stronger evidence, so only the latter are exploded into name variants.
    """
    anagram_hash = F.expr(
        _anagram_hash_expr("array_join(array_distinct(split(name, ' ')), '')")
    )
    grouped = evidence.groupBy(*_EVIDENCE_NAME_KEYS, "bits").agg(
        F.expr("min(client_id) AS client_id"),
        F.expr("min(client_id) < max(client_id) AS repeated"),
    )
    hashed = materialize(grouped.withColumn("letters", anagram_hash), "spellings")
    min_ids = materialize(
        hashed.where("repeated").selectExpr(*_EVIDENCE_NAME_KEYS, "client_id AS other"),
        "first_namesakes",
    )
    same_name_pairs = skew_join(evidence, min_ids, _EVIDENCE_NAME_KEYS).where(
        "client_id != other"
    )
    exact_matches = same_name_pairs.selectExpr(
        "client_id", "other", "kind", "bits", "0D AS against"
    )

    spellings = hashed.drop("repeated", "letters")
    is_weak = F.col("kind").isin(_WEAK_EVIDENCE_KINDS)
    pairs = materialize(
        exact_matches.union(_score_name_pairs(_alike(spellings.where(~is_weak)))),
        "pairs",
    )
    paired_ids = (
        pairs.where(~is_weak)
        .selectExpr("explode(array(client_id, other)) AS client_id")
        .distinct()
    )
    weak_spellings = skew_join(
        spellings.where(is_weak),
        materialize(paired_ids, "paired"),
        ["client_id"],
        "semi",
    )
    weak_pairs = _alike(weak_spellings).unionByName(
        _find_anagram_pairs(hashed.where(is_weak).drop("repeated"))
    )
    return pairs.union(_score_name_pairs(weak_pairs))


def find_duplicate_registrations(
    client_info: DataFrame, client_account: DataFrame
) -> DataFrame:
    """Return clients that are likely duplicate registrations of the same person.

    Evidence is a shared phone number, email address, or account opening branch and date. The result has
    ``client_id``, ``client_name``, ``person_id`` (the person's lowest client ID), their number of ``registrations``,
    the kinds of ``evidence`` that link this client, and their best match ``score``, above 0.5 and below 1.
    """
    edges = materialize(
        _find_candidate_pairs(
            materialize(
                _build_match_evidence(client_info, client_account), "named_evidence"
            )
        )
        .groupBy(
            F.expr("greatest(client_id, other) AS client_id"),
            F.expr("least(client_id, other) AS first_client"),
        )
        .agg(
            F.expr("collect_set(kind) AS kinds"), F.expr("max(bits - against) AS best")
        )
        .selectExpr(
            "client_id",
            "first_client",
            "kinds",
            "1 / (1 + pow(2, 1 - size(kinds) - best)) AS score",
        )
        .where("score > 0.5"),
        "same_person",
    )
    evidence_expr = "array_join(sort_array(array_distinct(flatten(collect_set(kinds)))), ',') AS evidence"
    endpoints = edges.withColumn(
        "client_id", F.expr("explode(array(client_id, first_client))")
    )
    return (
        find_connected_groups(edges, "person_id", "registrations")
        .join(
            endpoints.groupBy("client_id").agg(
                F.expr(evidence_expr), F.expr("max(score) AS score")
            ),
            "client_id",
        )
        .join(client_info, "client_id")
        .selectExpr(
            "client_id",
            "client_name",
            "person_id",
            "registrations",
            "evidence",
            "score",
        )
    )
