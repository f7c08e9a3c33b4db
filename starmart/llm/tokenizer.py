"""Batch text tokenization with a model from the `tokenizers` library."""

from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starmart.llm.arrays import flatten_bytes, lengths_to_offsets
from starmart.llm.piece_cache import PieceCache
from starmart.llm.text import split_on_whitespace

_WORDS_PER_CALL = 256
_PROBE_TEXT = "It's  one\ttwo\n\n3 - Four ; "


class BatchTokenizer:
    """Encodes texts as flat token ids with per-text offsets. Adds no special tokens and treats null as empty.

    Args:
        path: a `tokenizers` JSON file. Its truncation and padding settings are ignored.
        end_id: a token id to append to every text.
        by_word: encode each distinct word once, which is many times faster. This is exact for models that
            split on whitespace and discard it; other models are rejected.
    """

    def __init__(self, path: str, end_id: int | None = None, by_word: bool = False):
        self._settings = Path(path).read_text(encoding="utf-8")
        self._end_id, self._by_word = end_id, by_word
        if by_word and not np.array_equal(
            self._encode_texts([_PROBE_TEXT])[0],
            self._encode_texts(_PROBE_TEXT.split())[0],
        ):
            raise ValueError(
                f"{path} does not drop white space, so it cannot encode word by word"
            )

    def __getstate__(self) -> dict:
        return {name: vars(self)[name] for name in ("_settings", "_end_id", "_by_word")}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._by_word:
            data, text_offsets = flatten_bytes(texts)
            starts, lengths = split_on_whitespace(data, text_offsets)
            token_ids, word_offsets = self._cache.encode(
                self._encode_words, data, starts, lengths
            )
            offsets = word_offsets[np.searchsorted(starts, text_offsets)]
        else:
            token_ids, counts = self._encode_texts(
                [text or "" for text in texts.to_pylist()]
            )
            offsets = lengths_to_offsets(counts)
        if self._end_id is None:
            return token_ids, offsets
        return np.insert(token_ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _model(self) -> Tokenizer:
        model = Tokenizer.from_str(self._settings)
        model.no_truncation()
        model.no_padding()
        return model

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache()

    def _encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        token_ids = [
            self._model.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return np.fromiter(chain.from_iterable(token_ids), np.int32), np.fromiter(
            map(len, token_ids), np.int64
        )

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        token_ids, counts = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = [word.decode() for word in words[start : start + _WORDS_PER_CALL]]
            encoding = self._model.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_ids += encoding.ids
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return np.array(token_ids, np.int32), np.concatenate(counts)
