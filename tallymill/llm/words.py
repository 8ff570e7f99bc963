"""Vectorized word splitting and hashing, using flat arrays to avoid creating a Python object per word."""

import numpy as np
import pyarrow as pa
import xxhash

from tallymill.llm.arrays import pack_bytes, concat_ranges, mix64, unpack_bytes


class Words:
    """The words of a text batch, split on ASCII whitespace (space, tab through carriage return) and indexed batch-wide.

    ``starts`` and ``ends`` are byte offsets in ``data``. Text ``i`` has ``counts[i]`` words, starting at ``firsts[i]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, *, lower: bool = False):
        """Split ``texts`` into words. If ``lower`` is set, lowercase ASCII letters only."""
        data, self.text_offsets = unpack_bytes(texts)
        self.data = (
            data | ((data - ord("A") < 26).view(np.uint8) << 5) if lower else data
        )
        is_space = np.ones(len(data) + 2, bool)
        is_space[1:-1] = (data == ord(" ")) | (data - ord("\t") < 5)
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[self.text_offsets] = True
        self.starts = np.flatnonzero(~is_space[1:] & (is_space[:-1] | is_text_boundary))
        self.ends = np.flatnonzero(~is_space[:-1] & (is_space[1:] | is_text_boundary))
        self.firsts = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.firsts)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def values(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        if not len(self):
            return pa.array([], pa.binary())
        words_and_separators = pack_bytes(
            self.data, np.column_stack([self.starts, self.ends]).ravel()
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        dict_array = self.values().dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[dict_array.indices.to_numpy()]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words within a single text."""
        return concat_ranges(self.firsts[:-1], np.maximum(self.counts - width + 1, 0))


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, width: int, base: int = 0x9E3779B97F4A7C15
) -> np.ndarray:
    """Compute a polynomial rolling hash over ``width`` word hashes from each start index. ``base`` must be odd."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(hashes), base, np.uint64).cumprod(), out=prefix_sums[1:]
    )
    inverse_powers = np.full(len(hashes), pow(base, -1, 2**64), np.uint64).cumprod()
    return mix64(
        (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts]
    )
