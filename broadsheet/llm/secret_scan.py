"""Detect credentials in text and distinguish live secrets from examples by their number of distinct owners.

A key that appears under many owners was copied from documentation, while a high-entropy key with a single owner is
probably in use. Candidates are hashed at extraction, so the scan never shuffles or stores a plaintext secret.
Uses only built-in Spark SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.llm.frames import column, let, can_broadcast, unique_column_name
from broadsheet.operators.joins import skew_join
from broadsheet.sources.scratch import materialize

# Verdicts: widely copied; random-looking with one owner; random-looking with a few owners; neither common nor random.
EXAMPLE = "example"
LIVE = "live"
SHARED = "shared"
WEAK = "weak"

_PLACEHOLDER = r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|x{5}"
_MIN_BITS_PER_CHARACTER = 3.0
# Random alphanumeric strings switch between lowercase, uppercase and digits far more often than identifiers do.
_MIN_RUNS_PER_CHARACTER = 0.4


@dataclass(frozen=True)
class Detector:
    """A regex rule that detects secrets of at least ``min_length`` characters.

    Matches of ``pattern`` are leftmost and non-overlapping. The secret is capture group ``group``, which must end
    where the match ends. If the detector is not ``conclusive``, a match is reported only if it looks
    machine-generated and has few owners.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0
    conclusive: bool = True


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    Detector("access", r"AKIA[A-Z0-9]+", 20),
    Detector("hex", r"[0-9a-f]{24,}", 24),
    Detector(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{20})[A-Za-z_+-]*+[0-9][\w+-]*",
        20,
        conclusive=False,
    ),
)


@dataclass(frozen=True)
class ScanOptions:
    """Input columns, detectors, and the owner and repository thresholds for classifying a secret as an example.

    If ``owner_column`` is not set, the owner is the repository name up to its first ``/``.
    """

    repository_column: str = "source"
    owner_column: str | None = None
    example_owners: int = 5
    example_repositories: int = 5
    id_column: str = "doc_id"
    text_column: str = "text"
    detectors: tuple[Detector, ...] = DETECTORS

    @property
    def text(self) -> Column:
        return F.make_valid_utf8(column(self.text_column).cast("string"))

    @property
    def repository(self) -> Column:
        return column(self.repository_column).cast("string")

    @property
    def owner(self) -> Column:
        if self.owner_column:
            return column(self.owner_column).cast("string")
        return F.substring_index(self.repository, "/", 1)

    @property
    def row_key(self) -> Column:
        """A composite key that distinguishes rows even when ids are null or duplicated."""
        content_hash = F.xxhash64(
            self.owner, F.lit(0), self.repository, F.lit(1), self.text
        )
        return F.struct(
            column(self.id_column).alias("doc_id"), content_hash.alias("content")
        )


def _matches(text: Column, detector: Detector) -> Column:
    """Extract each match with the text preceding it. Most texts have no match and are scanned only once."""
    pattern = F.lit(detector.pattern)
    parts = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, detector.group).alias("secret"),
    )
    return F.when(text.rlike(detector.pattern), parts)


def _looks_random(secret: Column) -> Column:
    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(secret, character)) / F.length(secret)
        return acc - probability * F.log2(probability)

    entropy = F.aggregate(
        F.array_distinct(F.split(secret, "")), F.lit(0.0), add_entropy_term
    )
    return (entropy >= _MIN_BITS_PER_CHARACTER) & ~secret.rlike(_PLACEHOLDER)


def _looks_generated(secret: Column) -> Column:
    run_count = F.regexp_count(secret, F.lit("[a-z]+|[A-Z]+|[0-9]+"))
    return (
        secret.rlike("[a-z]")
        & secret.rlike("[A-Z]")
        & (run_count >= _MIN_RUNS_PER_CHARACTER * F.length(secret))
    )


def _extract_candidates(docs: DataFrame, options: ScanOptions) -> DataFrame:
    """Return one row per distinct input row and match, with the secret's offsets, hash and randomness flag."""

    def detector_attribute(attribute: str) -> Column:
        return F.lit([getattr(detector, attribute) for detector in options.detectors])[
            F.col("detector")
        ]

    matches = F.array(
        *(_matches(options.text, detector) for detector in options.detectors)
    )
    source_cols = (
        options.row_key.alias("row"),
        options.owner.alias("owner"),
        options.repository.alias("repository"),
    )
    secret = F.col("part.secret")
    # Use an outer explode: with an inner one, Spark would scan every text again to check for an empty array.
    matches_df = (
        docs.select(*source_cols, matches.alias("found"))
        .select(
            "row",
            "owner",
            "repository",
            F.posexplode_outer("found").alias("detector", "parts"),
        )
        .select(
            "row",
            "owner",
            "repository",
            "detector",
            F.posexplode("parts").alias("number", "part"),
        )
        .where(secret.isNotNull())
        .withColumns(
            {
                "advance": F.length("part.gap") + F.length("part.match"),
                "advance_bytes": F.octet_length("part.gap")
                + F.octet_length("part.match"),
                "match_length": F.length("part.match"),
                "length": F.length(secret),
                "length_bytes": F.octet_length(secret),
                "secret_hash": F.sha2(secret, 256),
                "random": _looks_random(secret),
                "generated": _looks_generated(secret),
            }
        )
        .drop("part")
        .distinct()
    )
    match_window = Window.partitionBy("row", "detector").orderBy("number")
    end_offsets = {
        "end": F.sum("advance").over(match_window),
        "end_byte": F.sum("advance_bytes").over(match_window),
    }
    return (
        matches_df.withColumns(
            {
                **end_offsets,
                "kind": detector_attribute("kind"),
                "conclusive": detector_attribute("conclusive"),
            }
        )
        .where(
            (F.col("length") >= detector_attribute("min_length"))
            & F.expr("conclusive OR (random AND generated)")
        )
        .withColumns(
            {
                "start": F.expr("end - length"),
                "start_byte": F.expr("end_byte - length_bytes"),
            }
        )
        .withColumn("match_start", F.expr("end - match_length"))
        .drop(
            "number",
            "advance",
            "advance_bytes",
            "match_length",
            "length",
            "length_bytes",
            "generated",
        )
    )


def _classify_candidates(docs: DataFrame, options: ScanOptions) -> DataFrame:
    """Return the reportable candidates with their corpus-wide owner and repository counts and their verdict."""
    candidates = materialize(_extract_candidates(docs, options), "candidates")
    ownership = (
        candidates.groupBy("secret_hash", "owner")
        .agg(F.expr("count(DISTINCT repository) AS repositories"))
        .groupBy("secret_hash")
        .agg(
            F.expr("count(owner) AS n_owners"),
            F.expr("sum(repositories) AS n_repositories"),
        )
    )
    verdict = f"""CASE
        WHEN n_owners >= {options.example_owners} AND n_repositories >= {options.example_repositories} THEN '{EXAMPLE}'
        WHEN NOT random THEN '{WEAK}' WHEN n_owners > 1 THEN '{SHARED}' ELSE '{LIVE}' END"""
    joined = skew_join(candidates, materialize(ownership, "ownership"), ["secret_hash"])
    return joined.withColumn("verdict", F.expr(verdict)).where(
        f"conclusive OR verdict != '{EXAMPLE}'"
    )


def _with_spans(
    docs: DataFrame, spans: DataFrame, output_col: str, options: ScanOptions
) -> DataFrame:
    """Add each row's ``spans`` as the sorted array ``output_col``. Spans need the row key and bounded-width fields."""
    join_key = unique_column_name(docs, "row_key")
    spans_col = unique_column_name(docs, "row_spans")
    spans = materialize(spans, "spans")
    sorted_spans = F.sort_array(F.collect_list(F.struct(*spans.drop("row").columns)))
    spans_by_row = spans.groupBy(F.col("row").alias(join_key)).agg(
        sorted_spans.alias(spans_col)
    )
    lookup = (
        F.broadcast(spans_by_row)
        if can_broadcast(spans)
        else spans_by_row.hint("shuffle_hash")
    )
    joined = docs.withColumn(join_key, options.row_key).join(lookup, join_key, "left")
    return joined.withColumn(output_col, F.coalesce(spans_col, F.array())).drop(
        join_key, spans_col
    )


def scan_secrets(docs: DataFrame, options: ScanOptions = ScanOptions()) -> DataFrame:
    """Add a ``secrets`` column to ``docs``: an array of findings sorted by start offset, then by detector.

    A finding has ``start``, ``detector``, ``end`` (zero-based code points, end exclusive), ``kind``, ``secret_hash``,
    ``n_owners``, ``n_repositories``, ``verdict`` and ``match_start``. The match starts before the secret when it
    includes a key name, as in ``token = ...``. Findings from different detectors may overlap.

    Texts are scanned in full regardless of length; null and empty texts have no findings. Null owners and
    repositories do not count toward the example thresholds. Duplicate rows do not inflate the counts, and each gets
    the same findings. Ids may be null or duplicated. An existing ``secrets`` column is overwritten, all other columns
    are preserved, and empty input gives empty output.
    """
    fields = (
        "start",
        "detector",
        "end",
        "kind",
        "secret_hash",
        "n_owners",
        "n_repositories",
        "verdict",
    )
    return _with_spans(
        docs,
        _classify_candidates(docs, options).select("row", *fields, "match_start"),
        "secrets",
        options,
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each of the sorted byte ``spans`` in ``text`` with ``mask``.

    Spark resolves a character offset by scanning from the start of the string. Byte offsets allow direct slicing,
    so the text is processed in a single pass.
    """

    def mask_bytes(data: Column) -> Column:
        def slice_before_span(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
            return F.substring(data, previous_end + 1, span["start"] - previous_end)

        segments = F.array_append(
            F.transform(spans, slice_before_span),
            F.substr(data, F.element_at(spans, -1)["end"] + 1),
        )
        return F.array_join(segments.cast("array<string>"), mask)

    return let(text.cast("binary"), mask_bytes)


def redact_secrets(
    docs: DataFrame,
    options: ScanOptions = ScanOptions(),
    mask: str = "<SECRET>",
    length_column: str | None = None,
) -> DataFrame:
    """Replace every ``scan_secrets`` finding in ``docs`` with ``mask``, except those classified as examples.

    Overlapping findings are merged into one mask. Each text is masked in a single pass, regardless of its length or
    number of secrets. All rows are preserved, including duplicates; null texts stay null, and empty input gives empty
    output. The only other column modified is ``length_column``, if present, which is recomputed for redacted texts.
    """
    span_window = Window.partitionBy("row").orderBy("start_byte", "detector")
    previous_max_end = F.max("end_byte").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_spans = (
        _classify_candidates(docs, options)
        .where(f"verdict != '{EXAMPLE}'")
        .withColumn(
            "opens", F.coalesce(F.col("start_byte") >= previous_max_end, F.lit(True))
        )
        .withColumn("stretch", F.count_if("opens").over(span_window))
        .groupBy("row", "stretch")
        .agg(F.min("start_byte").alias("start"), F.max("end_byte").alias("end"))
    )
    spans_col = unique_column_name(docs, "masked")
    redacted_col = unique_column_name(docs, "redacted")
    updates = {options.text_column: F.col(redacted_col)}
    if length_column and length_column.lower() in map(str.lower, docs.columns):
        updates[length_column] = F.length(redacted_col)
    return (
        _with_spans(docs, merged_spans.drop("stretch"), spans_col, options)
        .withColumn(
            redacted_col,
            F.when(
                F.size(spans_col) > 0, _mask_spans(options.text, F.col(spans_col), mask)
            ),
        )
        .withColumns(
            {name: F.coalesce(value, column(name)) for name, value in updates.items()}
        )
        .drop(spans_col, redacted_col)
    )
