"""Text batches stored as flat arrays, and an Arrow UDF wrapper for processing them with NumPy."""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows in one flat array. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_arrow(cls, array: pa.Array) -> "Ragged":
        """Build a ragged byte array from an Arrow string or binary array that has no nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def joined(cls, parts: Sequence["Ragged"]) -> "Ragged":
        lengths = np.concatenate([part.lengths for part in parts])
        return cls.of_lengths(np.concatenate([part.values for part in parts]), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, per_value: np.ndarray, dtype=np.int64) -> np.ndarray:
        """Sum ``per_value`` by row. It must have one entry for each element of ``values``."""
        totals = np.zeros((len(self), *per_value.shape[1:]), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            per_value, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def take(self, indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[indices]
        return Ragged.of_lengths(
            self.values[ranges(self.offsets[indices], lengths)], lengths
        )

    def as_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing the raw bytes of each row."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(
        starts - (ends - lengths), lengths
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def is_upper(data: np.ndarray) -> np.ndarray:
    return data - np.uint8(65) < 26


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase the ASCII letters in each text."""
    return Ragged(
        texts.values | (is_upper(texts.values).view(np.uint8) << 5), texts.offsets
    )


def split_words(texts: Ragged) -> tuple[Ragged, Ragged]:
    """Split texts on whitespace, returning the bytes of each word and the word indices of each text."""
    in_word = ~is_space(texts.values)
    is_continuation = np.zeros(len(in_word) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
    words = Ragged.of_lengths(texts.values[in_word], ends - starts)
    return words, Ragged(np.arange(len(starts)), np.searchsorted(starts, texts.offsets))


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_size`` each. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right"),
        )
        yield slice(start, int(stop))
        start = int(stop)


def iter_text_batches(
    texts: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[Ragged]:
    """Yield texts in batches of up to ``max_bytes``, so working memory is independent of Arrow's batch size."""
    for batch_slice in slice_by_size(Ragged.of_arrow(texts).lengths, max_bytes):
        yield Ragged.of_arrow(texts[batch_slice])


def make_text_udf(
    init_task: Callable[[], Callable[[Ragged], Mapping]],
    schema: StructType,
    max_bytes: int = BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that maps non-null text to a struct with the given ``schema``.

    ``init_task`` runs once per task. It returns a function that maps a batch of texts to one array
    per field, and that may keep models or caches between batches.
    """
    fields = list(to_arrow_schema(schema))

    def iter_results(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_batch = init_task()
        for array in arrays:
            for texts in iter_text_batches(array, max_bytes):
                outputs = process_batch(texts)
                columns = [
                    pa.array(outputs[field.name]).cast(field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from iter_results(arrays)
        _release_memory()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return arrow_udf(run, schema).asNondeterministic()


def _release_memory() -> None:
    """Release unused memory. Spark reuses workers, whose allocators would otherwise stay at peak usage."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
