"""Normalize client phone numbers, email addresses and names for matching."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches text to strip from a name: quoted remarks, "care of" suffixes and non-letter characters.
_NON_NAME_PATTERN = r'"[^"]*"|\bc/o\b.*|[^\p{L}\p{M}\u3000]'
# Matches characters that are not word separators: combining marks, ideographic spaces and spaces between Han characters.
_INTRA_WORD_PATTERN = r"[\p{M}\u3000]|(?<=\p{IsHan}) +(?=\p{IsHan})"


def normalize_phone(phone: Column | str) -> Column:
    """Strip everything but ASCII digits. Return null for placeholders with no nonzero digit."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.regexp_like(phone, F.lit("[1-9]")), digits)


def normalize_email(email: Column | str) -> Column:
    """Trim the address and lowercase its ASCII letters. Return null if it has no ``@``."""
    normalized = F.translate(
        F.trim(email), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.when(F.contains(email, F.lit("@")), normalized)


def tokenize_name(name: Column | str) -> Column:
    """Return sorted, space-separated lowercase tokens without remarks or punctuation. A Chinese name is one token."""
    cleaned = F.regexp_replace(
        F.regexp_replace(F.lower(name), _NON_NAME_PATTERN, " "), _INTRA_WORD_PATTERN, ""
    )
    return F.array_join(
        F.sort_array(F.regexp_extract_all(cleaned, F.lit("[^ ]+"), 0)), " "
    )
