"""Random and deterministic placeholder tokens. Neither is cryptographically secure: never use them as credentials."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from broadsheet.functions.fragments import quoted, text_literal

TOKEN_LENGTH = 10
# The 94 visible ASCII characters: a to z, A to Z, 0 to 9, then punctuation in code point order.
TOKEN_ALPHABET = string.ascii_letters + string.digits + string.punctuation


def _build_token(
    index_expr: Callable[[int], str], length: int, alphabet: str
) -> Column:
    """Build a token, using the SQL from ``index_expr(pos)`` to index ``alphabet`` at each 1-based position."""
    if length < 1 or not alphabet:
        raise ValueError("a token needs a positive length and a non-empty alphabet")
    chars = f"split({text_literal(alphabet)}, '')"
    return F.expr(
        " || ".join(
            f"get({chars}, int({index_expr(pos)}))" for pos in range(1, length + 1)
        )
    )


def random_token(length: int = TOKEN_LENGTH, alphabet: str = TOKEN_ALPHABET) -> Column:
    """Generate a random token per row, sampling each character uniformly and independently."""
    return _build_token(lambda _: f"rand() * {len(alphabet)}", length, alphabet)


def keyed_token(
    key: str, seed: int, length: int = TOKEN_LENGTH, alphabet: str = TOKEN_ALPHABET
) -> Column:
    """Generate a deterministic token from ``seed`` and the column ``key``.

    Each character is selected by the first four bytes of the MD5 digest of ``seed:key:pos``.
    """

    def index_expr(pos: int) -> str:
        digest = f"md5(concat('{seed:d}:', {quoted(key)}, ':{pos}'))"
        return f"bigint(conv(substring({digest}, 1, 8), 16, 10)) % {len(alphabet)}"

    return _build_token(index_expr, length, alphabet)
