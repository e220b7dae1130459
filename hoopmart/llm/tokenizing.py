"""Batch-encode texts with a byte-level BPE tokenizer, tokenizing each distinct word only once.

Byte-level BPE always starts a new token at a space followed by a visible character. A text can
therefore be split into chunks at those spaces and encoded by concatenating the chunks' token ids.
"""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hoopmart.llm import arrays

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_CACHE_BYTES = 2**25
_CHUNKS_PER_CALL = 128


def read_tokenizer(path: str | None = None) -> str:
    """Read and validate a tokenizer JSON file, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer_json = file.read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    has_supported_options = pre_tokenizer.get(
        "use_regex", True
    ) and not pre_tokenizer.get("add_prefix_space")
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or not has_supported_options
    ):
        raise ValueError(
            f"{file} is not a byte-level tokenizer that leaves its input as it is"
        )
    return tokenizer_json


class ChunkEncoder:
    """Text encoder that caches token ids per chunk, up to a fixed memory limit."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._widths[list(vocabulary.values())] = list(map(len, vocabulary))
        self._visible = np.arange(256) > ord(" ")
        self._visible[list(_UNICODE_SPACE_LEAD_BYTES)] = False
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._widths[token_id] = len(token.content.encode())
            self._visible[token.content.encode()[0]] = False
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, without adding special tokens."""
        data, text_offsets = arrays.to_byte_buffer(texts)
        split_points = self._cuts(data, text_offsets)
        split_points[text_offsets] = True
        split_points = np.flatnonzero(split_points)
        chunks = arrays.to_string_array(data, split_points).dictionary_encode()
        id_bytes, id_offsets = arrays.to_byte_buffer(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        return (
            id_bytes.view(ID_TYPE),
            id_offsets[np.searchsorted(split_points, text_offsets)] // ID_TYPE.itemsize,
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of split points: spaces followed by a visible character in the same text."""
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[:-2] = (data[:-1] == ord(" ")) & self._visible.take(data[1:])
        split_mask[offsets - 1] = False
        return split_mask

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        indices = arrays.find_indices(chunks, self._chunks)
        uncached = chunks.filter(indices < 0)
        indices[indices < 0] = len(self._chunks) + np.arange(len(uncached))
        ids = pa.concat_arrays([self._ids, self._tokenize(uncached)])
        if self._chunks.nbytes + uncached.nbytes + ids.nbytes <= _CACHE_BYTES:
            self._chunks, self._ids = pa.concat_arrays([self._chunks, uncached]), ids
        return ids.take(indices)

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        """Tokenize chunks, concatenating them at split points to reduce tokenizer calls."""
        data, offsets = arrays.to_byte_buffer(chunks)
        is_batch_boundary = ~self._cuts(data, offsets)[offsets]
        is_batch_boundary[::_CHUNKS_PER_CALL] = True
        encodings = (
            self._tokenizer.encode_batch_fast([batch_text], add_special_tokens=False)[
                0
            ].ids
            for batch_text in arrays.to_string_array(
                data, offsets[is_batch_boundary]
            ).to_pylist()
        )
        ids = np.fromiter(chain.from_iterable(encodings), ID_TYPE)
        token_offsets = np.searchsorted(
            arrays.lengths_to_offsets(self._widths[ids]), offsets
        )
        return arrays.to_binary_array(
            ids.view(np.uint8), token_offsets * ID_TYPE.itemsize
        )
