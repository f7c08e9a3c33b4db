"""Detect benchmark contamination in a corpus, including items that were edited or reformatted.

Texts are normalized to lowercase words, ignoring punctuation and formatting. An item of n normalized characters
allows k = floor(n * error_rate) edits and is split into k + 1 pieces. By the pigeonhole principle, any match
within k edits contains at least one unchanged piece, so exact matching on the pieces finds every candidate.

Candidates are verified with Myers' edit distance in two stages. By the same principle, some group of g adjacent
pieces has fewer than g edits, so a vectorized prefilter first checks each hit against its group, using one
machine word per hit. Only the remaining candidates are verified against the full item.

Items are broadcast in blocks of bounded size. The corpus is scanned once per block and is never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    rebatch_by_bytes,
)
from starmart.llm.edit_distance import min_substring_distance, iter_edit_distances
from starmart.llm.runtime import (
    Batches,
    broadcast_if_small,
    select_id_and_text,
    map_batches,
    row_key,
    materialize_to_storage,
)
from starmart.llm.text import normalize_texts

LEAK_SCHEMA = "doc_id long, item_id long, distance int, item_chars int"

_WORD_BITS = 64
_PIECES_PER_GROUP = 4
# Alphabet size of the prefilter. Character collisions can cause false positives, but never false negatives.
_SYMBOLS = 64
_HITS_PER_BATCH = 2**13
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


class ItemMatcher:
    """Index of a block of benchmark items, used for fuzzy matching against batches of texts."""

    def __init__(self, texts: pa.Array, error_rate: float, min_chars: int):
        normalized = normalize_texts(texts)
        joined = str(normalized)
        self.items = [
            joined[start:end].strip() for start, end in pairwise(normalized.offsets)
        ]
        self._budgets = [math.floor(len(item) * error_rate) for item in self.items]
        self._short_items = defaultdict(list)
        postings = defaultdict(list)
        groups = []
        masks = []
        for item_idx, (item, max_edits) in enumerate(zip(self.items, self._budgets)):
            if len(item) < max(min_chars, 1):
                self._short_items[item].append(item_idx)
                continue
            for bounds in _group_piece_bounds(len(item), max_edits + 1):
                for start, end in pairwise(bounds):
                    postings[item[start:end]].append((len(groups), end - 1 - bounds[0]))
                group_text = item[bounds[0] : bounds[-1]][:_WORD_BITS]
                groups.append((item_idx, bounds[0], len(group_text), len(bounds) - 2))
                masks.append(_symbol_masks(group_text))
        self._short_items.pop("", None)

        self._group_item, self._group_start, self._group_length, self._group_budget = (
            _to_columnar(groups, 4)
        )
        self._group_masks = np.array(masks, np.uint64).ravel()
        self._place_group, self._place_last = _to_columnar(
            list(chain.from_iterable(postings.values())), 2
        )
        self._place_offsets = lengths_to_offsets(
            [len(posting_list) for posting_list in postings.values()]
        )
        self._pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_idx, piece in enumerate(postings):
            self._pieces.add_word(piece, piece_idx)
        self._pieces.make_automaton()

    def find(self, texts: pa.Array) -> dict[tuple[int, int], int]:
        """Return the minimum edit distance for each (text index, item index) within the item's edit budget."""
        normalized = normalize_texts(texts)
        joined = str(normalized)
        offsets = normalized.offsets.tolist()
        matches = {}
        if self._short_items:
            for row, (start, end) in enumerate(pairwise(offsets)):
                matches |= {
                    (row, item_idx): 0
                    for item_idx in self._short_items.get(joined[start:end].strip(), ())
                }

        candidate_starts = defaultdict(set)
        for hit_ends, group_ids, group_starts in self._hits(joined):
            is_candidate = self._is_near(normalized.codes, group_ids, group_starts)
            rows = (
                np.searchsorted(normalized.offsets, hit_ends[is_candidate], "right") - 1
            )
            starts = (
                group_starts[is_candidate] - self._group_start[group_ids[is_candidate]]
            )
            for row, item_idx, start in zip(
                rows.tolist(),
                self._group_item[group_ids[is_candidate]].tolist(),
                starts.tolist(),
            ):
                candidate_starts[row, item_idx].add(start)

        for (row, item_idx), starts in candidate_starts.items():
            pattern, max_edits = self.items[item_idx], self._budgets[item_idx]
            distance = min(
                min_substring_distance(
                    pattern,
                    joined[max(start, offsets[row]) : min(end, offsets[row + 1])],
                )
                for start, end in _merge_windows(
                    starts, max_edits, len(pattern) + max_edits
                )
            )
            if distance <= max_edits:
                matches[row, item_idx] = distance
        return matches

    def _hits(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield exact piece hits in bounded batches of (inclusive end positions, group ids, expected group starts)."""
        stream = chain.from_iterable(
            self._pieces.iter(text) if len(self._pieces) else ()
        )
        while len(hits := np.fromiter(islice(stream, 2 * _HITS_PER_BATCH), np.int64)):
            piece_ends, piece_ids = hits[::2], hits[1::2]
            counts = self._place_offsets[piece_ids + 1] - self._place_offsets[piece_ids]
            for chunk in slice_by_size(counts, 2 * _HITS_PER_BATCH):
                posting_indices = concat_ranges(
                    self._place_offsets[piece_ids[chunk]], counts[chunk]
                )
                hit_ends = np.repeat(piece_ends[chunk], counts[chunk])
                yield hit_ends, self._place_group[
                    posting_indices
                ], hit_ends - self._place_last[posting_indices]

    def _is_near(
        self, codes: np.ndarray, group_ids: np.ndarray, group_starts: np.ndarray
    ) -> np.ndarray:
        """Return whether each group matches near its expected start, within the group's edit budget."""
        lengths = self._group_length[group_ids]
        max_edits = self._group_budget[group_ids]
        mask_offsets = group_ids * _SYMBOLS
        window_starts = group_starts - max_edits
        match_masks = (
            self._group_masks.take(
                mask_offsets
                + (codes.take(window_starts + step, mode="clip") & _SYMBOLS - 1)
            )
            for step in range((lengths + 2 * max_edits).max())
        )
        distances = iter_edit_distances(
            match_masks,
            lengths.astype(np.uint64),
            np.full(len(group_ids), 2**_WORD_BITS - 1, np.uint64),
        )
        return reduce(np.minimum, distances) <= max_edits


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = 20,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Return one row per pair of a `docs` row (doc_id, text) and an `items` row (item_id, text) found in it.

    The output columns are `doc_id`, `item_id`, `distance` (the minimum edit distance) and `item_chars` (the
    normalized item length). Texts that are null or contain no words never match. Null ids are preserved,
    duplicate rows produce duplicate results, and an empty input produces an empty result.

    Args:
        error_rate: Edits allowed per character of an item. Must be in [0, 0.5).
        min_chars: Minimum item length for substring matching. Shorter items, such as "yes", occur by chance,
            so they only match a text that has no other words.
        block_chars: Approximate number of item characters per scan. A task needs about 80 bytes per character.
    """
    if not 0 <= error_rate < 0.5:
        raise ValueError("error_rate must be at least 0 and below 0.5")
    items = items.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).filter(F.length("text") > 0)
    num_blocks = max(
        1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars)
    )
    block_id = F.pmod(F.xxhash64("item_id", "text"), num_blocks)
    block_leaks = [
        _scan(docs, items.filter(block_id == block).toArrow(), error_rate, min_chars)
        for block in range(num_blocks)
    ]
    return reduce(DataFrame.union, block_leaks)


def decontaminate(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop rows of `docs` that contain an item, keeping all columns. Rows sharing an id are checked independently."""
    join_key = F.xxhash64(row_key(docs))
    leaks = find_leaks(docs.select(join_key.alias("doc_id"), "text"), items, **options)
    contaminated_keys = broadcast_if_small(leaks.select("doc_id"))
    return docs.join(
        contaminated_keys, join_key == contaminated_keys["doc_id"], "left_anti"
    )


def with_passages(items: DataFrame, passage_chars: int = 150) -> DataFrame:
    """Return (item_id, text) for each item, plus passages under the same id for items longer than `passage_chars`.

    Matching on passages also detects partial quotes, such as a question without its answers. Passage length
    ignores punctuation and formatting. Passages overlap by half, so any quote of 1.5 times the passage length
    contains a full passage. Short, null and duplicate items pass through unchanged.
    """
    if passage_chars < 2:
        raise ValueError("passage_chars must be at least 2")
    text = F.col("text").cast("string")
    plain = F.col("plain")
    items = items.select(
        "item_id",
        text,
        F.trim(F.regexp_replace(text, _WORD_SEPARATOR_PATTERN, " ")).alias("plain"),
    )
    sliding_windows = F.regexp_extract_all(
        plain, F.lit(f"(?=(.{{{passage_chars}}})).{{{passage_chars // 2}}}"), 1
    )
    passages = F.array_union(
        sliding_windows, F.array(F.right(plain, F.lit(passage_chars)))
    )
    passages = F.when(F.length(plain) > passage_chars, passages).otherwise(F.array())
    return items.select(
        "item_id", F.explode(F.array_prepend(passages, text)).alias("text")
    )


def _scan(
    docs: DataFrame, items: pa.Table, error_rate: float, min_chars: int
) -> DataFrame:
    matcher = ItemMatcher(items["text"].combine_chunks(), error_rate, min_chars)
    broadcast_block = docs.sparkSession.sparkContext.broadcast(
        (matcher, items["item_id"].combine_chunks())
    )

    def scan_partition(batches: Batches) -> Batches:
        matcher, item_ids = broadcast_block.value
        for batch in rebatch_by_bytes(batches, 2**19):
            if matches := matcher.find(batch["text"]):
                rows, item_indices = map(list, zip(*matches))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(rows),
                        "item_id": item_ids.take(item_indices),
                        "distance": pa.array(matches.values(), pa.int32()),
                        "item_chars": pa.array(
                            [len(matcher.items[item_idx]) for item_idx in item_indices],
                            pa.int32(),
                        ),
                    }
                )

    leaks = materialize_to_storage(
        map_batches(select_id_and_text(docs), scan_partition, LEAK_SCHEMA)
    )
    broadcast_block.destroy()
    return leaks


def _group_piece_bounds(length: int, num_pieces: int) -> list[list[int]]:
    """Return the boundaries of evenly sized pieces, grouped to fit in a machine word."""
    bounds = [length * piece // num_pieces for piece in range(num_pieces + 1)]
    pieces_per_group = max(
        1, min(_PIECES_PER_GROUP, _WORD_BITS // math.ceil(length / num_pieces))
    )
    num_groups = math.ceil(num_pieces / pieces_per_group)
    return [
        bounds[
            num_pieces * group // num_groups : num_pieces * (group + 1) // num_groups
            + 1
        ]
        for group in range(num_groups)
    ]


def _symbol_masks(pattern: str) -> np.ndarray:
    masks = [0] * _SYMBOLS
    for position, char in enumerate(pattern):
        masks[ord(char) % _SYMBOLS] |= 1 << position
    return np.array(masks, np.uint64)


def _to_columnar(rows: list[tuple], num_columns: int) -> np.ndarray:
    return np.array(rows, np.int64).reshape(-1, num_columns).T.copy()


def _merge_windows(starts: set[int], before: int, after: int) -> list[list[int]]:
    """Build a window around each start position and merge overlapping windows."""
    windows = []
    for start in sorted(starts):
        if windows and start - before <= windows[-1][1]:
            windows[-1][1] = start + after
        else:
            windows.append([start - before, start + after])
    return windows
