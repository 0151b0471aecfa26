"""Encode text as token IDs using a ``tokenizers`` file.

Most of a corpus consists of repeated words. When the tokenizer allows it, texts are split into pre-tokens at
boundaries that no token spans, and each distinct pre-token is encoded only once. The resulting IDs are identical.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from airledger.llm.hashing import range_hashes
from airledger.llm.tasks import batch_by_text_length

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

_CHARACTERS_PER_BATCH = 4 << 20
_PIECES_PER_BATCH = 256
_REMEMBERED_BYTES = 40 << 20

_IS_GRAPHIC = np.isin(np.arange(256), range(0x21, 0x7F))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# UTF-8 lead bytes of characters that cannot be whitespace.
_IS_NON_SPACE = _IS_GRAPHIC | np.isin(
    np.arange(256), [*range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


class Vocabulary:
    """A tokenizer that is broadcast to executors, so only the driver needs the tokenizer file.

    ``path`` defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory. Token IDs are packed as
    little-endian unsigned integers of ``id_bytes`` bytes each: 2 if every ID fits, otherwise 4.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_text(encoding="utf-8")
        self.id_bytes = (
            2
            if max(Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16
            else 4
        )
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, rows: Iterator[tuple], end_id: int) -> Iterator[tuple]:
        """Replace the text in each row's last field with token IDs. ``end_id`` is the only special token added."""
        encoder = _load(self._definition.value, self.id_bytes)
        end_token = end_id.to_bytes(self.id_bytes, "little")
        for batch in batch_by_text_length(rows, _CHARACTERS_PER_BATCH):
            for row, ids in zip(batch, encoder.encode([row[-1] for row in batch])):
                yield *row[:-1], ids + end_token


def unpack_token_ids(ids: bytes, id_bytes: int) -> np.ndarray:
    """Unpack token IDs from bytes into an integer array."""
    return np.frombuffer(ids, f"<u{id_bytes}")


class _CachingEncoder:
    """An encoder that caches pre-tokens and their IDs in two Arrow arrays, with a sorted hash-to-position index."""

    def __init__(self, definition: str, id_bytes: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_bytes = id_bytes
        self._in_pieces = _is_plain_byte_level(json.loads(definition))
        self._forget()

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self._in_pieces:
            return self._ask(texts).to_pylist()
        pretokens, starts, stops = _pretokenize(texts)
        dict_encoded = pretokens.dictionary_encode()
        offsets, data = _array_to_buffers(
            self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return [
            data[start:stop].tobytes()
            for start, stop in zip(offsets[starts], offsets[stops])
        ]

    def _recall(self, pretokens: pa.Array) -> pa.Array:
        """Look up the IDs of distinct pre-tokens, encoding cache misses. An equality check handles hash collisions."""
        if self._pieces.nbytes > _REMEMBERED_BYTES:
            self._forget()
        offsets, data = _array_to_buffers(pretokens)
        hashes = range_hashes(data, offsets[:-1], offsets[1:])
        sort_order = np.argsort(hashes)
        cache_positions = np.empty(len(pretokens), np.int64)
        slots = self._hashes.searchsorted(hashes[sort_order])
        cache_positions[sort_order] = self._places.take(slots, mode="clip")
        is_miss = pc.not_equal(self._pieces.take(cache_positions), pretokens).to_numpy(
            zero_copy_only=False
        )[sort_order]
        miss_indices = sort_order[is_miss]
        slots = slots[is_miss]
        uncached, cache_positions[miss_indices] = pretokens.take(miss_indices), len(
            self._pieces
        ) + np.arange(len(miss_indices))
        self._ids = pa.concat_arrays(
            [self._ids, self._ask(uncached.to_numpy(zero_copy_only=False).tolist())]
        )
        self._pieces = pa.concat_arrays([self._pieces, uncached])
        self._hashes = np.insert(self._hashes, slots, hashes[miss_indices])
        self._places = np.insert(self._places, slots, cache_positions[miss_indices])
        return self._ids.take(cache_positions)

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([""], pa.large_string()), pa.array(
            [b""], pa.large_binary()
        )
        self._hashes, self._places = np.zeros(1, np.uint64), np.zeros(1, np.int32)

    def _ask(self, texts: list[str]) -> pa.Array:
        ids, offsets = [], [0]
        for start in range(0, len(texts), _PIECES_PER_BATCH):
            batch = texts[start : start + _PIECES_PER_BATCH]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                offsets.append(len(ids) * self._id_bytes)
        return _array_from_buffers(
            pa.large_binary(),
            np.array(offsets),
            np.array(ids, f"<u{self._id_bytes}").tobytes(),
        )


def _array_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and data buffers of an Arrow array."""
    _, offsets, data = values.buffers()
    return np.frombuffer(offsets, np.int64, len(values) + 1), np.frombuffer(
        data, np.uint8
    )


def _array_from_buffers(
    kind: pa.DataType, offsets: np.ndarray, data: bytes
) -> pa.Array:
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _pretokenize(texts: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into pre-tokens and return them with each text's start and stop indices.

    Byte-level tokenizers always split before a word's leading space, between a letter and a full stop or
    comma, and after an isolated newline.
    """
    encoded = [text.encode() for text in texts]
    # Separate texts with spaces so the split rules never inspect a neighbouring text.
    data = b" ".join([b"", *encoded, b""])
    codes = np.frombuffer(data, np.uint8)
    lengths = np.fromiter(map(len, encoded), np.int64)
    ends = np.cumsum(lengths + 1)
    spaces = np.flatnonzero(codes[:-1] == ord(" "))
    newlines = np.flatnonzero(codes == ord("\n"))
    punctuation = np.flatnonzero((codes == ord(".")) | (codes == ord(",")))
    is_boundary = np.zeros(len(data), bool)
    is_boundary[ends] = is_boundary[ends - lengths] = True
    is_boundary[spaces[_IS_NON_SPACE[codes[spaces + 1]]]] = True
    is_boundary[punctuation[_IS_LETTER[codes[punctuation - 1]]]] = True
    is_boundary[
        newlines[_IS_GRAPHIC[codes[newlines - 1]] & _IS_NON_SPACE[codes[newlines + 1]]]
        + 1
    ] = True
    offsets = np.flatnonzero(is_boundary)
    return (
        _array_from_buffers(pa.large_string(), offsets, data),
        offsets.searchsorted(ends - lengths),
        offsets.searchsorted(ends),
    )


@lru_cache(maxsize=1)
def _load(definition: str, id_bytes: int) -> _CachingEncoder:
    """Load one encoder per worker process. Parallelism is off by default, as Spark allots each worker one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingEncoder(definition, id_bytes)


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the config guarantees that no token spans a :func:`_pretokenize` boundary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and not any(
            set(token["content"]) & set(" .,\n") or token["lstrip"] or token["rstrip"]
            for token in config.get("added_tokens", [])
        )
    )
