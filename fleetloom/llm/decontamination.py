"""Detect benchmark contamination in training data and remove the affected spans or documents.

The benchmark's normalised word n-grams (windows) are broadcast as a hash set. Each task hashes and
looks up every window in its documents, then verifies hits word by word. Documents are not shuffled.

A benchmark too large for one broadcast is split into shards. A Bloom filter over all its windows
first rules out clean documents, so only candidates are materialised and scanned against each shard.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.llm.batches import add_arrow_columns, expand_ranges
from fleetloom.llm.joins import unique_column_name
from fleetloom.llm.spans import SPANS_SCHEMA, replace_spans
from fleetloom.llm.words import Words
from fleetloom.sources.scratch import materialise, tidy

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
# Maximum benchmark text size per broadcast. The index is about ten times larger than the text.
BROADCAST_TEXT_BYTES = 8 << 20
# The Bloom filter is sized to the benchmark text, up to this cap. Beyond it, false positives rise.
FILTER_BYTES = 128 << 20

_FILTER_HASHES = 10
_FINDINGS_SCHEMA = f"struct<n_words: long, n_hit: long, item_ids: array<string>, spans: {SPANS_SCHEMA}>"
_SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())


def find_contamination(
    df: DataFrame,
    benchmark_df: DataFrame,
    *,
    text: str = "text",
    into: str = "contamination",
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Add a struct column ``into`` with n_words, n_hit, item_ids and the spans of matched words.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window
    is ``window_words`` consecutive words of an item in ``benchmark_df`` (item_id, text), or the
    whole item if it is shorter. A document word is a hit if it falls within a matching window.
    ``item_ids`` lists the distinct matching items as sorted strings. A benchmark larger than
    ``broadcast_bytes`` is processed in shards, with the same result.

    Null or empty text has no words in either input. Items with a null id still match but are not
    listed. Duplicate documents get the same result, and duplicate items count once. An empty
    benchmark matches nothing, and an empty DataFrame stays empty.
    """
    items_df = benchmark_df.select(F.col("item_id").cast("string"), "text").distinct()
    size_bytes = items_df.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_shards = math.ceil((size_bytes or 0) / broadcast_bytes)
    schema = f"{into} {_FINDINGS_SCHEMA}"
    broadcast = df.sparkSession.sparkContext.broadcast
    if n_shards <= 1:
        index_bc = broadcast(_build_benchmark_index(items_df.toArrow(), window_words))
        return add_arrow_columns(
            df, [text], schema, _make_scanner_factory(_scan_texts, index_bc)
        )

    items_df = materialise(items_df)
    shards = [
        items_df.filter(F.pmod(F.xxhash64("item_id", "text"), n_shards) == i)
        for i in range(n_shards)
    ]
    bloom_filter = _WindowBloomFilter(min(size_bytes, FILTER_BYTES))
    for shard_df in shards:
        bloom_filter.add(shard_df.toArrow()["text"].combine_chunks(), window_words)
    screened_df = add_arrow_columns(
        df,
        [text],
        schema,
        _make_scanner_factory(_WindowBloomFilter.cleared, broadcast(bloom_filter)),
    )

    @tidy
    def scan_candidates(candidates_df: DataFrame) -> DataFrame:
        for shard_df in shards:
            index_bc = broadcast(
                _build_benchmark_index(shard_df.toArrow(), window_words)
            )
            candidates_df = materialise(
                add_arrow_columns(
                    candidates_df,
                    [text, into],
                    schema,
                    _make_scanner_factory(_scan_texts, index_bc),
                )
            )
            index_bc.destroy()
        return candidates_df

    return screened_df.filter(F.isnotnull(into)).union(
        scan_candidates(screened_df.filter(F.isnull(into)))
    )


def is_contaminated(
    findings: Column, min_hit_percent: float = MIN_HIT_PERCENT
) -> Column:
    """Return whether at least one word, and at least ``min_hit_percent`` of all words, matched."""
    return (findings.n_hit > 0) & (
        100 * findings.n_hit >= min_hit_percent * findings.n_words
    )


def drop_contaminated(
    df: DataFrame,
    benchmark_df: DataFrame,
    *,
    min_hit_percent: float = MIN_HIT_PERCENT,
    **options,
) -> DataFrame:
    """Drop contaminated rows and leave the rest unchanged. Null and empty texts are kept."""
    findings_col = unique_column_name(df, "_found")
    scanned_df = find_contamination(df, benchmark_df, into=findings_col, **options)
    return scanned_df.filter(
        ~is_contaminated(F.col(findings_col), min_hit_percent)
    ).drop(findings_col)


def remove_contaminated_spans(
    df: DataFrame, benchmark_df: DataFrame, *, text: str = "text", **options
) -> DataFrame:
    """Remove every matched span from the text, keeping all rows. Null text stays null."""
    findings_col = unique_column_name(df, "_found")
    scanned_df = find_contamination(
        df, benchmark_df, text=text, into=findings_col, **options
    )
    cleaned_text = replace_spans(
        F.col(text), F.col(findings_col).spans, lambda _: F.lit("")
    )
    return scanned_df.withColumn(text, cleaned_text).drop(findings_col)


def _iter_item_windows(
    words: Words, window_words: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct window width with the starting word indices of its windows."""
    widths = np.minimum(words.counts, window_words)
    for width in np.unique(widths[widths > 0]).tolist():
        item_rows = np.flatnonzero(widths == width)
        yield width, expand_ranges(
            words.firsts[item_rows], words.counts[item_rows] - width + 1
        )


class _WindowBloomFilter:
    """Bloom filter of benchmark windows. False positives are possible, false negatives are not."""

    def __init__(self, size_bytes: int):
        self._bytes = np.zeros(size_bytes, np.uint8)
        self._widths = set()

    def _bits(self, hashes: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte offset and bit mask of each hash for the given probe."""
        bit_positions = (hashes + probe * (hashes >> 32 | 1)) % (8 * len(self._bytes))
        return bit_positions >> 3, (1 << (bit_positions & 7)).astype(np.uint8)

    def add(self, items: pa.Array, window_words: int) -> None:
        """Add every window of the item texts to the filter."""
        words = Words(items, _SEPARATORS)
        for width, starts in _iter_item_windows(words, window_words):
            self._widths.add(width)
            hashes = words.range_hashes(starts, starts + width)
            for probe in range(_FILTER_HASHES):
                np.bitwise_or.at(self._bytes, *self._bits(hashes, probe))

    def cleared(self, texts: pa.Array) -> list[tuple | None]:
        """Return a zero-hit result for each text that cannot match, and None for each candidate."""
        words = Words(texts, _SEPARATORS)
        is_candidate = np.zeros(len(texts), bool)
        for width in self._widths:
            hashes = words.window_hashes(width)
            starts = np.flatnonzero(
                words.owners[: len(hashes)] == words.owners[width - 1 :]
            )
            for probe in range(_FILTER_HASHES):
                byte_offsets, masks = self._bits(hashes[starts], probe)
                starts = starts[self._bytes[byte_offsets] & masks > 0]
            is_candidate[words.owners[starts]] = True
        counts = words.counts.tolist()
        return [
            None if flag else (count, 0, [], [])
            for flag, count in zip(is_candidate, counts)
        ]


def _build_benchmark_index(items: pa.Table, window_words: int) -> dict:
    """Index the benchmark's words, item ids and distinct windows (per width, sorted by hash)."""
    words = Words(items["text"].combine_chunks(), _SEPARATORS)
    word_values = words.spellings()
    word_ids = word_values.dictionary_encode().indices.to_numpy()
    tables = {}
    for width, starts in _iter_item_windows(words, window_words):
        ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, width)[starts]
        hashes = words.range_hashes(starts, starts + width)
        order = np.lexsort((*ngrams.T, hashes))
        starts = starts[order]
        ngrams = ngrams[order]
        hashes = hashes[order]
        unique_idx = np.flatnonzero(
            np.concatenate([[True], (ngrams[1:] != ngrams[:-1]).any(axis=1)])
        )
        present = np.zeros(1 << max(16, (8 * len(unique_idx)).bit_length()), bool)
        present[hashes & (len(present) - 1)] = True
        tables[width] = {
            "present": present,
            "hashes": hashes[unique_idx],
            "starts": starts[unique_idx],
            "bounds": np.append(unique_idx, len(starts)),
            "items": words.owners[starts],
        }
    return {
        "spellings": word_values,
        "ids": items["item_id"].to_pylist(),
        "tables": tables,
    }


def _find_window_matches(
    words: Words, index: dict, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and window index of each verified match of this width."""
    table = index["tables"][width]
    hashes = words.window_hashes(width)
    starts = np.flatnonzero(table["present"][hashes & (len(table["present"]) - 1)])
    starts = starts[words.owners[starts] == words.owners[starts + width - 1]]
    low, high = (
        table["hashes"].searchsorted(hashes[starts], side) for side in ("left", "right")
    )
    starts, windows = np.repeat(starts, high - low), expand_ranges(low, high - low)
    if len(starts):
        word_values = words.spellings()
        for offset in range(width):
            expected = index["spellings"].take(table["starts"][windows] + offset)
            is_match = np.asarray(pc.equal(word_values.take(starts + offset), expected))
            starts, windows = starts[is_match], windows[is_match]
    return starts, windows


def _make_scanner_factory(
    scan_fn: Callable, lookup_bc: Broadcast
) -> Callable[[], Callable]:
    return lambda: lambda *columns: [scan_fn(lookup_bc.value, *columns)]


def _scan_texts(
    index: dict, texts: pa.Array, earlier: pa.Array | None = None
) -> list[tuple]:
    """Return the findings for each text, merged with those from earlier benchmark shards."""
    words = Words(texts, _SEPARATORS)
    hit_mask = np.zeros(len(words), bool)
    items_by_row = [set() for _ in texts]
    for width, table in index["tables"].items():
        starts, windows = _find_window_matches(words, index, width)
        hit_mask[starts[:, None] + np.arange(width)] = True
        for text_idx, window in set(
            zip(words.owners[starts].tolist(), windows.tolist())
        ):
            start, stop = table["bounds"][window : window + 2]
            items_by_row[text_idx].update(table["items"][start:stop].tolist())

    results = []
    prev_results = [None] * len(texts) if earlier is None else earlier.to_pylist()
    for row, (n_words, items, prev) in enumerate(
        zip(words.counts.tolist(), items_by_row, prev_results)
    ):
        if not items:
            results.append(tuple(prev.values()) if prev else (n_words, 0, [], []))
            continue
        item_ids = {index["ids"][item] for item in items} - {None}
        row_hits, (starts, ends) = hit_mask[words.firsts[row] :][
            :n_words
        ], _get_code_point_offsets(words, row)
        if prev:
            item_ids.update(prev["item_ids"])
            for span in prev["spans"]:
                row_hits[
                    slice(*np.searchsorted(starts, [span["start"], span["end"]]))
                ] = True
        runs = np.flatnonzero(np.diff(row_hits, prepend=False, append=False)).reshape(
            -1, 2
        )
        spans = [
            {"kind": "benchmark", "start": starts[a], "end": ends[b - 1]}
            for a, b in runs
        ]
        results.append((n_words, row_hits.sum(), sorted(item_ids), spans))
    return results


def _get_code_point_offsets(words: Words, row: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word within one text, in code points."""
    text_start, text_end = words.offsets[row : row + 2]
    continuations = np.flatnonzero(words.data[text_start:text_end] >> 6 == 0b10)
    row_slice = slice(*words.firsts[row : row + 2])
    starts = words.starts[row_slice] - text_start
    ends = words.ends[row_slice] - text_start
    return starts - continuations.searchsorted(
        starts
    ), ends - continuations.searchsorted(ends)
