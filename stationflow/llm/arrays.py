"""Vectorised steps on the Arrow batches that a task receives."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPLIT_BYTES = 2**19
# The multipliers of SplitMix64.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def slice_by_bytes(texts: pa.Array, n_bytes: int) -> Iterator[slice]:
    """Cut a batch between texts into parts of at most ``n_bytes`` plus one text, which bounds the working memory."""
    part = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // n_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(cuts))


class EncodedWords(NamedTuple):
    """Text ``i`` consists of the words ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and where each text's begin. Only ASCII white space separates words."""
    pieces = pc.ascii_split_whitespace(texts)
    words = pieces.flatten()
    bounds = pieces.offsets.to_numpy()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), bounds - np.searchsorted(
        np.flatnonzero(~is_word), bounds
    )


def dictionary_encode_words(texts: pa.Array) -> EncodedWords:
    """Number the distinct words, so that costly work is done once for each."""
    parts = [
        split_into_words(texts[part]) for part in slice_by_bytes(texts, _SPLIT_BYTES)
    ]
    bounds = np.cumsum(
        np.concatenate([[0], *(np.diff(own_bounds) for _, own_bounds in parts)])
    )
    # Every chunk comes back with the same, complete dictionary.
    chunks = pa.chunked_array([words for words, _ in parts]).dictionary_encode().chunks
    codes = pa.chunked_array([chunk.indices for chunk in chunks], pa.int32()).to_numpy()
    return EncodedWords(chunks[0].dictionary if chunks else texts[:0], codes, bounds)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sums between consecutive bounds, which span all values. An empty range sums to 0."""
    sums = np.zeros(
        (len(bounds) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    filled = bounds[:-1] < bounds[1:]
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=sums.dtype)
    return sums


def lookup_indices(known: pa.Array, values: pa.Array | np.ndarray) -> np.ndarray:
    """Where each value stands in ``known``, or -1. So the last row of a lookup table can serve unknown values."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pc.index_in(values, value_set=known).fill_null(-1).to_numpy()


def mix64(numbers: np.ndarray) -> np.ndarray:
    """A bijection on unsigned 64-bit numbers in which every input bit affects every output bit."""
    numbers = (numbers ^ (numbers >> 30)) * np.uint64(_FIRST_MIX)
    numbers = (numbers ^ (numbers >> 27)) * np.uint64(_SECOND_MIX)
    return numbers ^ (numbers >> 31)


def hash_ranges(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each range of unsigned values that depends on its content alone, from one pass over them."""
    powers, inverses = (
        np.full(len(values), base, np.uint64).cumprod()
        for base in (_GOLDEN, pow(_GOLDEN, -1, 2**64))
    )
    prefixes = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=prefixes[1:])
    return mix64((prefixes[stops] - prefixes[starts]) * inverses[starts])
