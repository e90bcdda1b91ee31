"""Vectorized word tokenization and n-gram hashing for a batch of texts."""

import numpy as np
import pyarrow as pa

from fleetloom.llm.batches import flatten_bytes, expand_ranges

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _scrambled(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that mixes each input bit into all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class Words:
    """A batch of texts split into words on ASCII separators, with A-Z lowercased.

    Words are indexed consecutively across the batch. ``starts`` and ``ends`` are byte offsets into
    ``data``, and ``owners`` holds each word's text index. The words of text i run from
    ``firsts[i]`` (inclusive) to ``firsts[i + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array, separators: bytes):
        data, self.offsets = flatten_bytes(texts)
        lowercase_bytes = data.tobytes().lower()
        self.data = np.frombuffer(lowercase_bytes, np.uint8)
        is_word_byte = bytearray(b"\1" * 256)
        for separator in separators:
            is_word_byte[separator] = 0
        self._inside = np.frombuffer(lowercase_bytes.translate(is_word_byte), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self._inside[:-1] & self._inside[1:]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.firsts = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.firsts)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

        # Polynomial prefix sums over the word hashes give any window's hash in constant time.
        weighted_hashes = self._hashes(lowercase_bytes) * _powers(_HASH_BASE, len(self))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(weighted_hashes)]
        )
        self._unshift = _powers(pow(_HASH_BASE, -1, 1 << 64), len(self))

    def __len__(self) -> int:
        return len(self.starts)

    def _hashes(self, lowercase_bytes: bytes) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in 8-byte chunks."""
        uint64_view = np.ndarray(
            len(lowercase_bytes), "<u8", lowercase_bytes + bytes(8), strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return _scrambled(
                chunks + remaining.astype(np.uint64) * np.uint64(_HASH_BASE)
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_chunks)
        offsets = 8 * expand_ranges(np.ones_like(extra_chunks), extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(self.starts[word_idx] + offsets, lengths[word_idx] - offsets),
        )
        return hashes

    def range_hashes(
        self, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        """Return a uniformly distributed 64-bit hash for each word range ``[start, stop)``."""
        sums = (self._sums[stops] - self._sums[starts]) * self._unshift[starts]
        return _scrambled(sums).view(np.int64)

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash each sliding window of ``width`` words. Windows may cross text boundaries."""
        num_windows = max(len(self) - width + 1, 0)
        return self.range_hashes(
            slice(0, num_windows), slice(width, width + num_windows)
        )

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text.

        A text with at least one word but fewer than ``width`` is treated as a single shingle.
        """
        hashes, shingles = self.window_hashes(width), []
        for start, count in zip(self.firsts.tolist(), self.counts.tolist()):
            if count >= width:
                text_hashes = np.sort(hashes[start : start + count - width + 1])
                shingles.append(
                    text_hashes[
                        np.concatenate([[True], text_hashes[1:] != text_hashes[:-1]])
                    ]
                )
            else:
                range_starts = np.full(min(count, 1), start)
                shingles.append(self.range_hashes(range_starts, range_starts + count))
        return shingles

    def spellings(self) -> pa.LargeBinaryArray:
        """Return the bytes of each word as an Arrow array."""
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data[self._inside])]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
