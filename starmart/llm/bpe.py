"""Byte-level BPE encoding and decoding with the vocabulary of a `tokenizers` JSON file.

Text is pre-tokenized into pieces, roughly words. The bytes of a piece form a doubly linked list, and a priority
queue orders its adjacent pairs by merge rank. A merge invalidates the neighbouring queued pairs, which are
skipped when popped, so a piece of n bytes takes O(n log n) time. Decoding concatenates the bytes of
the tokens. Both are column functions and need no shuffle; only the vocabulary is broadcast.

Null and empty texts encode to an empty array, and a null array decodes to an empty string. Rows are processed
independently, so duplicate rows, empty tables and extra columns need no special handling.
"""

import json
import re
import sys
from functools import cache, cached_property
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from starmart.llm.arrays import (
    flatten_bytes,
    list_column,
    list_offsets,
    lengths_to_offsets,
    slice_by_size,
)
from starmart.llm.piece_cache import PieceCache
from starmart.llm.runtime import make_text_udf
from starmart.sources.shipping import ship_package

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
# Contraction suffixes that form a single piece with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_TOMBSTONE = -1


class Vocabulary:
    """The tokens and merges of a byte-level BPE model, applied to Arrow columns."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        token_to_id = config["model"]["vocab"]
        symbols = _byte_symbols()
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self._byte_ids = [token_to_id[symbol] for symbol in symbols]
        self._ranks = {
            (token_to_id[left], token_to_id[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = [token_to_id[left + right] for left, right in merges]
        self._special = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self._classes = _character_classes()

        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(symbols)}
        id_to_bytes = {
            token_id: bytes(map(symbol_to_byte.__getitem__, token))
            for token, token_id in token_to_id.items()
        }
        id_to_bytes |= {
            token_id: content for content, token_id in self._special.items()
        }
        self._strings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.large_binary(),
        )

    def merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges to a piece, lowest rank first and leftmost on ties, and return its token ids."""
        if piece in self._special:
            return [self._special[piece]]
        get_rank = self._ranks.get
        symbols = [_TOMBSTONE, *map(self._byte_ids.__getitem__, piece), _TOMBSTONE]
        prev_links = list(range(-1, len(symbols) - 1))
        next_links = list(range(1, len(symbols) + 1))
        queue = [
            (rank, left)
            for left, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapify(queue)
        while queue:
            rank, left = heappop(queue)
            right = next_links[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            merged_id = symbols[left] = self._merged[rank]
            symbols[right] = _TOMBSTONE
            prev_index = prev_links[left]
            next_index = next_links[right]
            next_links[left], prev_links[next_index] = next_index, left
            if (rank := get_rank((symbols[prev_index], merged_id))) is not None:
                heappush(queue, (rank, prev_index))
            if (rank := get_rank((merged_id, symbols[next_index]))) is not None:
                heappush(queue, (rank, left))
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Special token strings map to their special token ids."""
        data, offsets = flatten_bytes(texts)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        boundaries = char_offsets[
            self._piece_offsets([text or "" for text in texts.to_pylist()])
        ]
        ids, id_offsets = self._cache.encode(
            self._merge_all, data, boundaries[:-1], np.diff(boundaries)
        )
        return list_column(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        texts, unknown_id = [], len(self._strings) - 1
        for row_slice in slice_by_size(np.diff(list_offsets(ids)), 2**18):
            flat_ids = ids[row_slice].flatten().fill_null(unknown_id).to_numpy()
            flat_ids = np.where(
                (flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids
            )
            data, offsets = flatten_bytes(self._strings.take(flat_ids))
            bounds = offsets[list_offsets(ids[row_slice])]
            texts += [
                str(data[start:end].data, "utf-8", "replace")
                for start, end in pairwise(bounds)
            ]
        return pa.array(texts, pa.string())

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache()

    def _merge_all(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        merged = [self.merge(piece) for piece in pieces]
        return np.fromiter(chain.from_iterable(merged), np.int32), np.fromiter(
            map(len, merged), np.int64
        )

    def _piece_offsets(self, texts: list[str]) -> np.ndarray:
        """Return the character offsets of the pieces in the concatenated texts.

        A piece is a special token, a contraction, or a run of letters, numbers, other symbols or whitespace. Before
        other text, the last whitespace character splits off: a space prefixes the next piece, any other is its own.
        """
        offsets = lengths_to_offsets([len(text) for text in texts])
        code_points = np.frombuffer(
            ("".join(texts) + "\0\0\0").encode("utf-32-le"), np.uint32
        )
        special_spans = self._special_spans(texts, offsets)
        is_hard_boundary = np.zeros(len(code_points), bool)
        is_hard_boundary[offsets] = is_hard_boundary[
            list(chain.from_iterable(special_spans))
        ] = True

        classes = self._classes.take(code_points)
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:] |= classes[1:] != classes[:-1]
        is_last_whitespace = (
            (classes[:-1] == _WHITE) & is_boundary[1:] & ~is_hard_boundary[1:]
        )
        is_boundary[:-1] |= is_last_whitespace
        is_boundary[1:] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_boundary & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + step] == ord(letter))
                    & ~is_hard_boundary[matches + step]
                ]
            is_boundary[matches + 1], is_boundary[matches + len(suffix) + 1] = (
                False,
                True,
            )
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary[: offsets[-1] + 1])

    def _special_spans(
        self, texts: list[str], offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not self._special:
            return []
        longest_first = sorted(
            (content.decode() for content in self._special), key=len, reverse=True
        )
        pattern = re.compile("|".join(map(re.escape, longest_first)))
        matches = (
            (offset, match)
            for text, offset in zip(texts, offsets)
            for match in pattern.finditer(text)
        )
        return [
            (offset + match.start(), offset + match.end()) for offset, match in matches
        ]


class BytePairCodec:
    """Column functions for the model in a `tokenizers` JSON file. The file size bounds the broadcast size."""

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        self._spark = spark
        self.vocabulary = spark.sparkContext.broadcast(Vocabulary(path))

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as an `array<int>` of token ids."""
        vocabulary = self.vocabulary
        return make_text_udf(
            self._spark, lambda texts: vocabulary.value.encode(texts), "array<int>"
        )(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode a column of token id arrays to text."""
        vocabulary = self.vocabulary

        def decode(id_lists: pa.Array) -> pa.Array:
            return vocabulary.value.decode(id_lists)

        return F.arrow_udf(decode, "string")(ids)


def tokenize(docs: DataFrame, path: str) -> DataFrame:
    """Tokenize each row into `doc_id`, `ids`, `n_tokens` and `round_trips` (whether decoding restores the text)."""
    vocabulary = BytePairCodec(docs.sparkSession, path).vocabulary

    def encode_and_check(texts: pa.Array) -> pa.Array:
        ids = vocabulary.value.encode(texts)
        round_trips = pc.equal(vocabulary.value.decode(ids), texts.fill_null(""))
        return pa.StructArray.from_arrays([ids, round_trips], ["ids", "round_trips"])

    encode_udf = make_text_udf(
        docs.sparkSession, encode_and_check, "ids array<int>, round_trips boolean"
    )
    encoded = docs.select("doc_id", encode_udf("text").alias("coded"))
    return encoded.select(
        "doc_id",
        "coded.ids",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        "coded.round_trips",
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += (
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    )
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("only plain byte-level BPE models are supported")


def _byte_symbols() -> list[str]:
    """Return each byte's vocabulary symbol: its own character if visible, else the next unused one from U+0100."""
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


@cache
def _character_classes() -> np.ndarray:
    """Return the character class of every code point, using the same Unicode version as `tokenizers`."""
    all_chars = str(
        np.arange(sys.maxunicode + 1, dtype=np.uint32).data,
        "utf-32-le",
        "surrogatepass",
    )
    classes = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_WHITE, r"\s+"),
    ):
        class_chars = "".join(regex.findall(pattern, all_chars))
        # `tokenizers` splits this run at characters that its Unicode version does not define yet.
        for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(
            class_chars
        )[::2]:
            classes[
                np.frombuffer(class_chars[start:end].encode("utf-32-le"), np.uint32)
            ] = char_class
    return classes
