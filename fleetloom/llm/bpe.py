"""Byte-pair encoding (BPE) and decoding using the vocabulary in a tokenizer file.

The file uses the ``tokenizers`` JSON format, and the token ids match that library's output. The
library is used only for normalisation and pre-tokenization. Merging is implemented here: each
word is an array of tokens with a parallel array of adjacent-pair ranks. Each step finds the
lowest-ranked pair, merges it and updates the two neighbouring ranks. Words with the same token
count are stacked into a matrix so that the step is vectorised.
"""

import heapq
import json
import re
import struct
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fleetloom.llm.batches import as_strings, add_arrow_columns, flatten_bytes

# Scanning is quadratic in a word's length, so longer words keep their ranks in a heap.
SHORT_WORD_LENGTH = 96
# Size limit of a task's encoding cache, in characters. Each entry adds about 100 of overhead.
_MEMO_CHARACTERS = 60_000_000
# Batch size for encoding uncached words.
_WORDS_AT_ONCE = 20_000
# Sentinel larger than any rank, but small enough for the interpreter's fast integer comparison.
_NO_MERGE = 1 << 29


class MergeRules:
    """BPE merge rules in rank order, each mapping a pair of token ids to a merged id."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(rules)
        }
        self._made = np.array([merged_id for _, _, merged_id in rules], np.int32)
        self._pairs = pd.Index(
            [left << 32 | right for left, right in self._ranks], np.int64
        )
        self._pair_ranks = np.array([*self._ranks.values(), _NO_MERGE], np.int32)

    def apply(self, ids: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Apply all merges and return the packed token ids of each word.

        The lowest-ranked pair is merged first, with ties broken left to right. ``ids`` holds the
        concatenated words, which must be non-empty.
        """
        ids = ids.astype("<i4")
        stops = np.cumsum(lengths)
        new_lengths = lengths.copy()
        starts = stops - lengths
        is_short = lengths <= SHORT_WORD_LENGTH
        ranks = self._ranks_of(ids, np.roll(ids, -1))
        ranks[stops - 1] = _NO_MERGE
        new_lengths[is_short] = self._by_scanning(
            ids, ranks, starts[is_short], lengths[is_short]
        )
        for word_idx in np.flatnonzero(~is_short):
            word_slice = slice(starts[word_idx], stops[word_idx])
            merged = self._by_heap(
                ids[word_slice].tolist(), ranks[word_slice][:-1].tolist()
            )
            ids[word_slice][: len(merged)], new_lengths[word_idx] = merged, len(merged)
        packed = ids.tobytes()
        bounds = zip(starts.tolist(), (starts + new_lengths).tolist())
        return [packed[4 * start : 4 * stop] for start, stop in bounds]

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]

    def _by_scanning(
        self,
        ids: np.ndarray,
        initial_ranks: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Merge each word in place at its start offset in ``ids`` and return the new lengths.

        Each iteration drops one column from the matrices and appends the words of that length.
        """
        new_lengths, active, max_width = (
            lengths.copy(),
            np.empty(0, int),
            lengths.max(initial=0),
        )
        tokens = ranks = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            columns = np.arange(width)
            new_words = np.flatnonzero(lengths == width)
            idx, active = starts[new_words, None] + columns, np.append(
                active, new_words
            )
            tokens, ranks = np.vstack([tokens, ids[idx]]), np.vstack(
                [ranks, initial_ranks[idx]]
            )

            pos = ranks.argmin(axis=1)
            done = ranks[np.arange(len(active)), pos] == _NO_MERGE
            ids[starts[active[done], None] + columns], new_lengths[active[done]] = (
                tokens[done],
                width,
            )

            keep_mask = ~done[:, None] & (columns != pos[:, None] + 1)
            active, pos = active[~done], pos[~done]
            tokens, ranks = (
                m[keep_mask].reshape(len(active), width - 1) for m in (tokens, ranks)
            )
            rows = np.arange(len(active))
            tokens[rows, pos], ranks[rows, pos] = (
                self._made[ranks[rows, pos]],
                _NO_MERGE,
            )

            rows = np.append(rows, rows)
            left = np.append(pos - 1, pos)
            in_bounds = (left >= 0) & (left < width - 2)
            rows, left = rows[in_bounds], left[in_bounds]
            ranks[rows, left] = self._ranks_of(
                tokens[rows, left], tokens[rows, left + 1]
            )
        return new_lengths

    def _by_heap(self, tokens: list[int], ranks: list[int]) -> list[int]:
        size = len(tokens)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = sorted(
            rank * size + pos for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        tokens, ranks = [*tokens, None], [*ranks, _NO_MERGE]
        while heap:
            rank, pos = divmod(heapq.heappop(heap), size)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right], ranks[right] = (
                self._made.item(rank),
                None,
                _NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos) if pos > 0 else (pos,):
                ranks[left] = self._ranks.get(
                    (tokens[left], tokens[next_pos[left]]), _NO_MERGE
                )
                if ranks[left] != _NO_MERGE:
                    heapq.heappush(heap, ranks[left] * size + left)
        return [token for token in tokens if token is not None]


class _EncodingCache:
    """Cache of string encodings that is cleared entirely once it exceeds its size limit."""

    def __init__(self, encode_batch: Callable[[list[str]], list[bytes]]):
        self._encode_all = encode_batch
        self._known = {}
        self._used = 0

    def joined(self, sequences: list[list[str]]) -> list[bytes]:
        """Return the concatenated encodings of the strings in each sequence."""
        if self._used > _MEMO_CHARACTERS:
            self._known, self._used = {}, 0
        uncached = list(set().union(*sequences).difference(self._known))
        self._used += sum(map(len, uncached)) + 100 * len(uncached)
        for start in range(0, len(uncached), _WORDS_AT_ONCE):
            batch = uncached[start : start + _WORDS_AT_ONCE]
            self._known.update(zip(batch, self._encode_all(batch)))
        return [
            b"".join(map(self._known.__getitem__, sequence)) for sequence in sequences
        ]


def _load(tokenizer_file: str) -> str:
    """Validate a tokenizer file and return its JSON text. Only the driver needs access to it."""
    source = Path(tokenizer_file).read_text(encoding="utf-8")
    spec = json.loads(source)
    options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    flags = "single_word", "lstrip", "rstrip", "normalized"
    suffixes = "", spec["model"].get("end_of_word_suffix") or ""
    byte_tokens = {
        char + suffix for char in ByteLevel.alphabet() for suffix in suffixes
    }
    if (
        spec["model"].get("type") != "BPE"
        or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
        or not spec["model"]["vocab"].keys() >= byte_tokens
        or any(map(spec["model"].get, options))
        or any(token[flag] for token in spec["added_tokens"] for flag in flags)
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    return source


def _split_on_whitespace(text: str) -> list[str]:
    """Split text on spaces and newlines, for tokenizers that discard them."""
    return text.replace("\n", " ").split(" ")


def _build_text_encoder(source: str) -> Callable[[list[str]], list[bytes]]:
    """Build a function that encodes each text as packed little-endian 32-bit token ids."""
    spec = json.loads(source)
    model = spec["model"]
    vocabulary = model["vocab"]
    suffix = model["end_of_word_suffix"] or ""
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = MergeRules(
        [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
    )
    empty_model = {
        "model": {"type": "BPE", "vocab": {}, "merges": []},
        "added_tokens": [],
    }
    tokenizer = Tokenizer.from_str(json.dumps(spec | empty_model))
    normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    added_tokens = {
        tok["content"]: struct.pack("<I", tok["id"]) for tok in spec["added_tokens"]
    }
    added_pattern = "|".join(
        map(re.escape, sorted(added_tokens, key=len, reverse=True))
    )
    split_on_added_tokens = re.compile(f"({added_pattern or '(?!)'})").split
    chars = [chr(code) for code in range(ord(max(ByteLevel.alphabet())) + 1)]
    char_ids, end_of_word_ids = (
        np.array([vocabulary.get(char + ending, 0) for char in chars])
        for ending in ("", suffix)
    )

    def encode_words(words: list[str]) -> list[bytes]:
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        ids = char_ids[code_points]
        lengths = np.fromiter(map(len, words), int)
        last_indices = np.cumsum(lengths) - 1
        ids[last_indices] = end_of_word_ids[code_points[last_indices]]
        return merges.apply(ids, lengths)

    def encode_chunks(chunks: list[str]) -> list[bytes]:
        encoded = word_cache.joined(
            [[word for word, _ in pre_tokenize(normalise(chunk))] for chunk in chunks]
        )
        return list(map(added_tokens.get, chunks, encoded))

    # A word never spans a non-whitespace character followed by a space, so it is safe to split
    # there. Most of the resulting chunks are cache hits.
    split_segment = (
        re.compile(r"(?<=\S)(?= )").split
        if pre_tokenize(" \n")
        else _split_on_whitespace
    )

    def split_into_chunks(text: str) -> list[str]:
        chunks = []
        for i, segment in enumerate(split_on_added_tokens(text)):
            chunks += [segment] if i % 2 else split_segment(segment)
        return chunks

    word_cache = _EncodingCache(encode_words)
    chunk_cache = _EncodingCache(encode_chunks)
    return lambda texts: chunk_cache.joined([split_into_chunks(text) for text in texts])


def _to_id_lists(ids: pa.Array) -> pa.ListArray:
    """Convert a list or packed binary array to token id lists, treating nulls as empty."""
    if pa.types.is_list(ids.type):
        offsets = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0))])
        return pa.ListArray.from_arrays(offsets, ids.flatten())
    data, offsets = flatten_bytes(ids)
    return pa.ListArray.from_arrays(offsets // 4, data.view("<i4"))


def encode(
    df: DataFrame, tokenizer_file: str, *, text: str = "text", packed: bool = False
) -> DataFrame:
    """Tokenize each text and add ``token_ids`` and ``n_tokens``, without truncation or padding.

    ``token_ids`` is an array by default. With ``packed``, it is a binary column of little-endian
    uint32 values, the format used by training shards. Special tokens are not inserted, but any
    that appear literally in the text are mapped to their ids. Null or empty text yields no tokens,
    duplicate rows get the same tokens, and empty input gives empty output. No shuffle is required.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(_load(tokenizer_file))

    def make_encoder() -> Callable[[pa.Array], list]:
        encode_texts = _build_text_encoder(tokenizer_bc.value)

        def encode_batch(texts: pa.Array) -> list:
            encoded = encode_texts(as_strings(texts))
            ids = (
                encoded
                if packed
                else _to_id_lists(pa.array(encoded, pa.large_binary()))
            )
            return [ids, [len(packed_ids) // 4 for packed_ids in encoded]]

        return encode_batch

    ids_type = "binary" if packed else "array<int>"
    return add_arrow_columns(
        df, [text], f"token_ids {ids_type}, n_tokens long", make_encoder
    )


def decode(
    rows: DataFrame,
    tokenizer_file: str,
    *,
    ids: str = "token_ids",
    readable: bool = False,
) -> DataFrame:
    """Decode array or packed token ids into a ``decoded`` column, keeping special tokens.

    If the tokenizer file defines no decoder, the raw tokens are joined with spaces. Set
    ``readable`` to get normalised text instead. Null input decodes to an empty string, and null or
    unknown ids are skipped. Duplicate rows get the same text, and an empty DataFrame stays empty.
    """
    tokenizer_bc = rows.sparkSession.sparkContext.broadcast(_load(tokenizer_file))

    def make_decoder() -> Callable[[pa.Array], list]:
        table, separator = _build_decode_table(json.loads(tokenizer_bc.value), readable)
        unk_id = len(table) - 1

        def decode_batch(values: pa.Array) -> list:
            id_lists = _to_id_lists(values)
            flat_ids = id_lists.values.fill_null(unk_id).to_numpy()
            tokens = table.take(
                np.where((flat_ids >= 0) & (flat_ids < unk_id), flat_ids, unk_id)
            )
            valid_offsets = np.concatenate([[0], np.cumsum(tokens.is_valid())])
            tokens = pa.ListArray.from_arrays(
                valid_offsets[id_lists.offsets], tokens.drop_null()
            )
            return [as_strings(pc.binary_join(tokens, separator))]

        return decode_batch

    return add_arrow_columns(rows, [ids], "decoded string", make_decoder)


def _build_decode_table(spec: dict, readable: bool) -> tuple[pa.BinaryArray, bytes]:
    """Return the id-to-bytes lookup table, with a trailing null entry, and the token separator."""
    suffix = spec["model"]["end_of_word_suffix"] or ""
    as_text = readable or spec["decoder"] is not None
    # Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unicode_to_byte = dict(enumerate(sorted(set(range(0x100)) - set(printable)), 0x100))

    def decode_token(token: str) -> bytes:
        if not as_text:
            return token.encode()
        word = token.removesuffix(suffix)
        return word.translate(unicode_to_byte).encode("latin-1") + (
            b"" if word == token else b" "
        )

    id_to_bytes = {
        idx: decode_token(token) for token, idx in spec["model"]["vocab"].items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    table = pa.array(
        [id_to_bytes.get(idx) for idx in range(max(id_to_bytes) + 2)], pa.binary()
    )
    return table, b"" if as_text else b" "
