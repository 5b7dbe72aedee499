"""Fill-in-the-middle (FIM) transformation for training autoregressive models to infill (Bavarian et al. 2022).

Two split points per text are sampled as unit ranks, and a ``rank_index`` converts them to byte offsets. The Python
workers return only these offsets, not the text. Random draws are derived from a hash of the seed and the id, so
splits are deterministic across runs and task retries. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.frames import column, unique_column_name
from broadsheet.llm.ragged import Ragged
from broadsheet.llm.rank_index import RankIndex
from broadsheet.llm.words import is_white_space
from broadsheet.llm.workers import apply_row_udf

# Output formats: unchanged, prefix-suffix-middle and suffix-prefix-middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"

# Per unit type, a function that flags the UTF-8 bytes starting a unit. The first byte of a text always starts one.
UNITS: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "code_points": lambda data: (data & 0xC0) != 0x80,
    "words": lambda data: ~is_white_space(data) & is_white_space(np.roll(data, 1)),
    "lines": lambda data: np.roll(data, 1) == ord("\n"),
}


@dataclass(frozen=True)
class FimOptions:
    """Options for the FIM transformation.

    ``percent`` of the texts are split at ``unit`` boundaries, and ``spm_percent`` of those use the SPM format.

    The marks are sentinel tokens that precede the three segments. A sentinel must not contain another, or overlap
    another or itself, because a segment ending in a partial sentinel would make the boundary ambiguous.
    """

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    unit: str = "code_points"
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self) -> None:
        if self.unit not in UNITS or not (
            0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100
        ):
            raise ValueError(
                f"the unit must be one of {', '.join(UNITS)}, and both percentages from 0 to 100"
            )
        overlapping = (
            b.startswith(a[i:])
            for a, b in product(self.marks, repeat=2)
            for i in range(1, len(a))
        )
        if any(a in b for a, b in permutations(self.marks, 2)) or any(overlapping):
            raise ValueError("the marks must neither contain nor overlap each other")

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def _cuts(unit: str, texts: pa.Array, *draws: pa.Array) -> pa.StructArray:
    """Return each text's unit count and the start and end byte offsets of its middle segment."""
    text_bytes = Ragged.from_texts(texts)
    is_boundary = np.append(UNITS[unit](text_bytes.values), True)
    is_boundary[text_bytes.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    index = RankIndex.fit(boundaries)
    first_ranks = np.searchsorted(boundaries, text_bytes.offsets)
    unit_counts = np.diff(first_ranks)
    ranks = np.sort([draw.to_numpy() % (unit_counts + 1) for draw in draws], axis=0)
    start, end = index.offsets(first_ranks[:-1] + ranks) - text_bytes.offsets[:-1]
    return pa.StructArray.from_arrays(
        [unit_counts, start, end], ["units", "start", "end"]
    )


def fill_in_middle(
    docs: DataFrame,
    options: FimOptions = FimOptions(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Apply the FIM transformation to ``docs`` and add ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars``.

    The last two count code points and are null when the form is ``plain``. A text stays plain if it is not sampled,
    is empty or null, or contains a sentinel. The middle is empty if both split points are equal.

    Texts are never truncated. Rows with the same id get the same random draws, and rows with a null id are seeded by
    their text. Existing columns with the four output names are overwritten and all others are preserved. Empty input
    produces an empty result.
    """
    text = F.make_valid_utf8(column(text_column).cast("string"))
    sampling_key = F.coalesce(column(id_column).cast("string"), text, F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{options.seed}:"), sampling_key), 256)
    draws = [
        F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint")
        for i in range(4)
    ]
    splits = apply_row_udf(
        text,
        draws[:2],
        partial(_cuts, options.unit),
        "units bigint, start bigint, end bigint",
    )

    prefix_mark, suffix_mark, middle_mark = map(F.lit, options.marks)
    has_sentinel = (
        text.contains(prefix_mark)
        | text.contains(suffix_mark)
        | text.contains(middle_mark)
    )
    is_plain = (
        (splits["units"] == 0) | (draws[2] % 100 >= options.percent) | has_sentinel
    )
    text_bytes = text.cast("binary")
    temp_col = unique_column_name(docs, "parts")
    segments = F.struct(
        F.when(is_plain, PLAIN)
        .when(draws[3] % 100 < options.spm_percent, SPM)
        .otherwise(PSM)
        .alias("form"),
        splits["units"].alias("units"),
        F.substr(text_bytes, F.lit(1), splits["start"]).cast("string").alias("prefix"),
        F.substr(text_bytes, splits["start"] + 1, splits["end"] - splits["start"])
        .cast("string")
        .alias("middle"),
        F.substr(text_bytes, splits["end"] + 1).cast("string").alias("suffix"),
    )
    form, units, prefix, middle, suffix = (
        F.col(temp_col)[f] for f in ("form", "units", "prefix", "middle", "suffix")
    )
    fim_text = (
        F.when(
            form == PSM,
            F.concat(prefix_mark, prefix, suffix_mark, suffix, middle_mark, middle),
        )
        .when(
            form == SPM,
            F.concat(suffix_mark, suffix, prefix_mark, prefix, middle_mark, middle),
        )
        .otherwise(text)
    )
    output_columns = {
        text_column: fim_text,
        "form": form,
        "n_units": units,
        "prefix_chars": F.when(form != PLAIN, F.length(prefix).cast("bigint")),
        "middle_chars": F.when(form != PLAIN, F.length(middle).cast("bigint")),
    }
    return (
        docs.withColumn(temp_col, segments).withColumns(output_columns).drop(temp_col)
    )


def restore_text(
    fim_text: Column, form: Column, options: FimOptions = FimOptions()
) -> Column:
    """Reconstruct the original text from the ``fim_text`` and ``form`` produced by ``fill_in_middle``."""
    prefix_mark, suffix_mark, middle_mark = options.marks

    def extract(start_mark: str, end_mark: str) -> Column:
        return F.substring_index(
            F.substring_index(fim_text, end_mark, 1), start_mark, -1
        )

    middle = F.substring_index(fim_text, middle_mark, -1)
    return (
        F.when(
            form == PSM,
            F.concat(
                extract(prefix_mark, suffix_mark),
                middle,
                extract(suffix_mark, middle_mark),
            ),
        )
        .when(
            form == SPM,
            F.concat(
                extract(prefix_mark, middle_mark),
                middle,
                extract(suffix_mark, prefix_mark),
            ),
        )
        .otherwise(fim_text)
    )
