"""Byte-level tokenization with a per-task cache, so each distinct word is encoded once.

The byte-level BPE pre-tokenizer regex never extends a match from non-whitespace into whitespace, and
has no lookbehind. A text can therefore be split wherever whitespace follows non-whitespace: encoding
the segments separately gives the same ids as encoding the whole. Most segments in a corpus are duplicates.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from adloom.llm.batches import Ragged, is_space

TOKEN_ID_DTYPE = np.dtype("<u4")

# Non-ASCII code points with the Unicode White_Space property.
_MULTIBYTE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_MULTIBYTE_SPACE_BYTES = [
    int.from_bytes(chr(code).encode()) for code in _MULTIBYTE_SPACES
]
_CACHE_BYTES = 32 << 20
_SEGMENTS_PER_CALL = 64


def find_segment_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the offsets in UTF-8 ``data`` where ASCII whitespace follows a non-whitespace character."""
    space_mask = is_space(data)
    candidates = np.flatnonzero(space_mask[1:] & ~space_mask[:-1]) + 1
    after_multibyte = np.flatnonzero(data[candidates - 1] >= 0x80)
    prev_bytes = sum(
        data.take(candidates[after_multibyte] - 1 - i, mode="clip").astype(np.int64)
        << 8 * i
        for i in range(3)
    )
    follows_space = np.isin(prev_bytes, _MULTIBYTE_SPACE_BYTES) | np.isin(
        prev_bytes & 0xFFFF, _MULTIBYTE_SPACE_BYTES
    )
    return np.delete(candidates, after_multibyte[follows_space])


class SegmentCache:
    """Encodes batches of texts, calling ``encode_segments`` only for cache misses.

    The whole cache is cleared once it exceeds ``max_bytes``.
    """

    def __init__(
        self,
        encode_segments: Callable[[pa.Array], Ragged],
        max_bytes: int = _CACHE_BYTES,
    ):
        self._encode_segments = encode_segments
        self._max_bytes = max_bytes
        self._forget()

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text."""
        if self._known.nbytes + self._ids.values.nbytes > self._max_bytes:
            self._forget()
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        is_boundary[find_segment_boundaries(texts.values)] = is_boundary[
            texts.offsets
        ] = True
        segments = Ragged(texts.values, np.flatnonzero(is_boundary))
        batch_dict = segments.as_binary().dictionary_encode()
        num_cached = len(self._known)
        merged_dict = pa.concat_arrays(
            [self._known, batch_dict.dictionary]
        ).dictionary_encode()
        self._known = merged_dict.dictionary
        new_segments = self._known[num_cached:].cast(pa.large_string())
        self._ids = Ragged.joined([self._ids, self._encode_segments(new_segments)])
        ids = self._ids.take(merged_dict.indices.to_numpy()[num_cached:]).take(
            batch_dict.indices.to_numpy()
        )
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(segments.offsets, texts.offsets)]
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._ids = Ragged.of_lengths(np.empty(0, TOKEN_ID_DTYPE), [])


@dataclass(frozen=True)
class ByteTokenizer:
    """A byte-level BPE definition in the ``tokenizers`` JSON format, serialized with each task.

    No BOS or EOS token is added, and truncation and padding are disabled. A special token's string
    inside a text is encoded as that token, which is the library's default.
    """

    definition: str

    @classmethod
    def from_file(cls, path: str) -> "ByteTokenizer":
        """Load a tokenizer, raising ``ValueError`` unless splitting texts at whitespace is known to be safe."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        uses_byte_level_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        alters_encoding = (
            config["normalizer"]
            or pre_tokenizer.get("add_prefix_space")
            or model.get("dropout")
        )
        has_subword_affixes = model.get("end_of_word_suffix") or model.get(
            "continuing_subword_prefix"
        )
        spans_whitespace = any(
            added_token["lstrip"]
            or added_token["rstrip"]
            or added_token["content"].split() != [added_token["content"]]
            for added_token in config["added_tokens"]
        )
        if (
            not uses_byte_level_regex
            or alters_encoding
            or has_subword_affixes
            or spans_whitespace
        ):
            raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
        return cls(definition)

    def start(self) -> "TaskTokenizer":
        return TaskTokenizer(self.definition)


class TaskTokenizer:
    """A tokenizer loaded for a single task. ``token_bytes`` maps each token id to its length in bytes."""

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        vocabulary = self._library.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in self._library.get_added_tokens_decoder().items():
            self.token_bytes[token_id] = len(added_token.content.encode())
        self.encode = SegmentCache(self._encode_segments).encode

    def _encode_segments(self, segments: pa.Array) -> Ragged:
        """Encode runs of segments joined at stable boundaries, then split the ids back up by byte length."""
        segment_bytes = Ragged.of_arrow(segments)
        is_run_start = ~np.isin(
            segment_bytes.offsets, find_segment_boundaries(segment_bytes.values)
        )
        is_run_start[::_SEGMENTS_PER_CALL] = True
        runs = (
            Ragged(segment_bytes.values, segment_bytes.offsets[is_run_start])
            .as_binary()
            .cast(pa.large_string())
        )
        # Pass one text per call, or the library would start a thread on every core of the machine.
        encode = partial(self._library.encode_batch_fast, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encode([run])[0].ids for run in runs.to_pylist()),
            TOKEN_ID_DTYPE,
        )
        return Ragged(
            ids,
            np.searchsorted(
                self.token_bytes[ids].cumsum(), segment_bytes.offsets, "right"
            ),
        )
