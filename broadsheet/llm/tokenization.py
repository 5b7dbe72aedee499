"""Tokenization that matches the tokenizer library exactly, caching each distinct pre-token's IDs per worker.

Byte-level BPE encodes each pre-token (a word with its leading space, a run of punctuation) independently. This
module splits only at guaranteed pre-tokenizer boundaries, so a piece may contain several pre-tokens but never a
partial one, and concatenating the pieces' IDs gives the text's IDs. Other tokenizer types encode whole texts.
"""

from __future__ import annotations

import hashlib
import json
import os
import string
from collections.abc import Container
from dataclasses import dataclass, field
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa

from broadsheet.llm.ragged import Ragged, concat_ranges
from broadsheet.llm.shingles import translate_bytes
from broadsheet.llm.span_table import Spans, SpanTable

_CACHE_SLOTS = 1 << 21
# Total byte capacity for cached pre-tokens, which also bounds the number of cached token IDs.
_CACHE_BYTES = 1 << 24
_PLAIN_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file."""

    suffix: str
    digest: str
    content: bytes = field(compare=False, repr=False)

    @classmethod
    def load(cls, path: str) -> TokenizerFile:
        """Read the tokenizer file at ``path``. A bare file name is resolved against ``TOKENIZER_DIR``."""
        file = Path(path) if os.sep in path else Path(os.environ["TOKENIZER_DIR"], path)
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"{file.name} is neither a .json nor a .model tokenizer")
        content = file.read_bytes()
        return cls(file.suffix, hashlib.sha256(content).hexdigest(), content)


@dataclass(frozen=True)
class PreTokens:
    """A pre-tokenized batch: the ``spans`` of all pieces and their ``sizes`` in bytes, grouped by text."""

    spans: Spans
    sizes: Ragged


def _build_boundary_table(
    space_rule_bytes: Container[int], punctuation_rule_bytes: Container[int]
) -> bytes:
    """Build a byte translation table with one bit per split rule. Splitting is safe where adjacent bytes share a bit."""
    return bytes(
        (byte in space_rule_bytes) | (byte in punctuation_rule_bytes) << 1
        for byte in range(256)
    )


class Encoder:
    """Encodes texts without truncating, padding or adding special tokens. Special tokens in the text are recognized."""

    def __init__(self, file: TokenizerFile):
        if file.suffix == ".model":
            import sentencepiece

            processor = sentencepiece.SentencePieceProcessor(model_proto=file.content)
            self._encode = lambda texts: processor.encode(texts, num_threads=1)
        else:
            import tokenizers

            # Disable tokenizer parallelism by default, since Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = tokenizers.Tokenizer.from_buffer(file.content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
            self._encode = lambda texts: [encoding.ids for encoding in encode(texts)]

    def ids(self, texts: pa.Array) -> Ragged:
        """Return the token IDs for each text. Null texts produce no tokens."""
        return Ragged.of_lists(self._encode(texts.fill_null("").to_pylist()), np.uint32)


class CachingEncoder(Encoder):
    """A byte-level BPE encoder with a fixed-size, direct-mapped cache from pre-tokens to token IDs."""

    def __init__(
        self, file: TokenizerFile, special_tokens: list[str], max_token_id: int
    ):
        super().__init__(file)
        punctuation = set(string.punctuation.encode()) - set(
            "".join(special_tokens).encode()
        )
        self._ends = _build_boundary_table(range(0x21, 0x100), _ALPHANUMERIC)
        self._begins = _build_boundary_table(b" \n", punctuation)
        self._id_type = np.min_scalar_type(max_token_id)
        self._start_cache(_CACHE_BYTES)

    def pre_tokens(self, texts: pa.Array) -> PreTokens:
        text_bytes = Ragged.from_texts(texts)
        data = text_bytes.values
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = translate_bytes(data[:-1], self._ends) & translate_bytes(
            data[1:], self._begins
        )
        # Don't split after possible non-ASCII whitespace (2 bytes led by C2, 3 by E1-E3): it may merge with what follows.
        is_boundary[2:] &= data[:-1] != 0xC2
        is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        is_boundary[text_bytes.offsets] = True
        pieces = Ragged(data, np.flatnonzero(is_boundary))
        return PreTokens(
            Spans.of(pieces),
            Ragged(pieces.sizes, np.searchsorted(pieces.offsets, text_bytes.offsets)),
        )

    def lengths(self, pieces: Spans) -> np.ndarray:
        """Return the number of tokens in each piece."""
        return self._places(pieces)[1]

    def ids(self, texts: pa.Array) -> Ragged:
        pre_tokens = self.pre_tokens(texts)
        starts, lengths = self._places(pre_tokens.spans)
        return Ragged.of_sizes(
            self._pool[concat_ranges(starts, lengths)].astype(np.uint32),
            pre_tokens.sizes.sums(lengths),
        )

    def _places(self, pieces: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's offset and length in the token ID pool, encoding and caching any misses."""
        if len(pieces.data) > self._cache.room:
            self._start_cache(max(_CACHE_BYTES, len(pieces.data)))
        entries = self._cache.lookup(pieces)
        cache_misses = np.flatnonzero(entries == 0)
        unique_misses = (
            pieces.take(cache_misses).strings().to_texts().dictionary_encode()
        )
        ids = Ragged.of_lists(
            self._encode(
                unique_misses.dictionary.to_numpy(zero_copy_only=False).tolist()
            ),
            self._id_type,
        )
        new_entries = (self._used + ids.offsets[:-1]) << 32 | ids.sizes
        self._pool[self._used : self._used + len(ids.values)] = ids.values
        self._used += len(ids.values)
        self._cache.add(Ragged.from_texts(unique_misses.dictionary), new_entries)
        entries[cache_misses] = new_entries[unique_misses.indices.to_numpy()]
        return entries >> 32, entries & 0xFFFFFFFF

    def _start_cache(self, key_bytes: int) -> None:
        self._cache = SpanTable(_CACHE_SLOTS, key_bytes, np.int64)
        self._pool, self._used = np.empty(key_bytes, self._id_type), 0


@lru_cache(maxsize=1)
def worker_encoder(file: TokenizerFile) -> Encoder:
    """Return the per-process encoder for ``file``, so its cache is reused across tasks."""
    if file.suffix != ".json":
        return Encoder(file)
    config = json.loads(file.content)
    added_tokens = config["added_tokens"]
    is_splittable = (
        config["model"]["type"] == "BPE"
        and not config["model"].get("dropout")
        and not config["normalizer"]
        and _PLAIN_BYTE_LEVEL.items()
        <= {"use_regex": True, **(config["pre_tokenizer"] or {})}.items()
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            char.isspace() for token in added_tokens for char in token["content"]
        )
    )
    if not is_splittable:
        return Encoder(file)
    max_token_id = max(
        [*config["model"]["vocab"].values(), *(token["id"] for token in added_tokens)]
    )
    return CachingEncoder(
        file, [token["content"] for token in added_tokens], max_token_id
    )
