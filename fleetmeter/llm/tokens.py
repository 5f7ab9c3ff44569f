"""Tokenize text with a `tokenizers` vocabulary file, caching the token ids of each distinct word."""

import os
import re
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fleetmeter.errors import JobError
from fleetmeter.llm.arrays import ArrowColumn, Ragged, utf8_bytes

ID_TYPE = np.dtype("<u4")
REMEMBERED_WORDS = 2**20

_WORD_BATCH_SIZE = 2**12
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# Latin, Greek and Cyrillic letters, all of which normalize independently of adjacent characters.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_PROBE_TEXT = (
    "It's 1024 km.\n\nNo,  we'll\tstay:\r\n  (été)   здесь?\n! CamelCase a.b,c\n\n"
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise JobError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


@dataclass(frozen=True)
class DocumentEncoder:
    """A tokenizer and its end-of-document id. Serialized to the executors, so they do not need the vocabulary file."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> Self:
        """Load a tokenizer. Like byte-level BPE, it must encode each whitespace-prefixed word independently."""
        definition = Path(path).read_text(encoding="utf-8")
        cache = _get_word_token_cache(definition)
        expected_ids = cache.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if (
            _WordTokenCache(cache.tokenizer)
            .encode(pa.array([_PROBE_TEXT]))
            .values.tolist()
            != expected_ids
        ):
            raise JobError(
                f"the tokenizer in {path} does not encode words independently of each other"
            )
        return cls(definition, end_id)

    def encode(self, texts: ArrowColumn) -> Ragged:
        """Return the untruncated token ids of each text, followed by `end_id`. Nulls are treated as empty text."""
        ids, bounds = _get_word_token_cache(self.definition).encode(texts)
        return Ragged(
            np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))
        )


class _WordTokenCache:
    """Per-process cache of token ids, keyed by word including its leading whitespace."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self._model = tokenizer.model
        # Whitespace before an added token is tokenized as if it ended the text, so do not split there.
        added_lead_bytes = [
            token.content.encode()[0]
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[_WHITESPACE_LEAD_BYTES + added_lead_bytes] = False
        self._spelling = _spelling(tokenizer)
        self._plain = frozenset(map(chr, self._spelling))
        self._ends_letter = np.zeros((256, 256), bool)
        for *lead_bytes, last_byte in (
            letter.encode() for letter in self._plain - {" "}
        ):
            self._ends_letter[lead_bytes or slice(None), last_byte] = True
        self._words = pa.array([], pa.large_string())
        self._ids = Ragged(np.zeros(0, ID_TYPE), np.zeros(1, np.int64))

    def encode(self, texts: ArrowColumn) -> Ragged:
        words, (word_indices, word_offsets) = self._distinct_words(texts)
        ids, token_offsets = self._ids_of(words).take(word_indices)
        return Ragged(ids, token_offsets[word_offsets])

    def _distinct_words(self, texts: ArrowColumn) -> tuple[pa.Array, Ragged]:
        words, word_offsets = self._cut(texts)
        encoded = words.dictionary_encode()
        return encoded.dictionary, Ragged(encoded.indices.to_numpy(), word_offsets)

    def _cut(self, texts: ArrowColumn) -> tuple[pa.Array, np.ndarray]:
        """Split before each space or newline that is guaranteed to be the last whitespace before a word.

        Such newlines, and word-final commas and periods, become separate words to reduce the distinct word count.
        """
        data, bounds = utf8_bytes(texts)
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        spaces = spaces[self._opens_word[data[spaces + 1]]]
        word_ends = spaces[spaces > 2] - 1
        punctuation = word_ends[
            (data[word_ends] == ord(",")) | (data[word_ends] == ord("."))
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = is_boundary[spaces[data[spaces] == ord("\n")] + 1] = True
        is_boundary[
            punctuation[self._ends_letter[data[punctuation - 2], data[punctuation - 1]]]
        ] = True
        is_boundary[bounds - 1] = False
        is_boundary[bounds] = True
        byte_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(byte_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(data)
        )
        return words, np.searchsorted(byte_offsets, bounds)

    def _ids_of(self, words: pa.Array) -> Ragged:
        """Return the token ids of distinct `words`, encoding and caching any cache misses."""
        self._make_room()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return self._ids.take(cache_indices)

    def _learn(self, words: pa.Array) -> None:
        ids = [self._ids.values]
        bounds = [self._ids.bounds]
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            encoded = list(
                map(
                    self._word_ids,
                    words[start : start + _WORD_BATCH_SIZE].to_numpy(
                        zero_copy_only=False
                    ),
                )
            )
            ids.append(np.fromiter(chain.from_iterable(encoded), ID_TYPE))
            bounds.append(
                bounds[-1][-1] + np.fromiter(map(len, encoded), np.int64).cumsum()
            )
        self._words = pa.concat_arrays([self._words, words])
        self._ids = Ragged(np.concatenate(ids), np.concatenate(bounds))
        # Release freed memory, since the growing arrays cannot reuse the smaller blocks left by earlier copies.
        pa.system_memory_pool().release_unused()

    def _word_ids(self, word: str) -> list[int]:
        """Encode one word. Words of plain letters skip preprocessing, which costs four times as much as the model."""
        if word.removeprefix(" ").isalpha() and self._plain.issuperset(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._spelling))
            ]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _make_room(self) -> None:
        """Evict the newest entries until the cache is within its limits, since frequent words tend to appear early."""
        while (
            len(self._words) > REMEMBERED_WORDS
            or self._words.nbytes > 32 * REMEMBERED_WORDS
        ):
            new_size = len(self._words) * 3 // 4
            self._words = self._words[:new_size]
            self._ids = Ragged(
                self._ids.values[: self._ids.bounds[new_size]],
                self._ids.bounds[: new_size + 1],
            )


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table from characters to their normalized, pre-tokenized form.

    Covers a leading space and every letter that does not cause a word to be split.
    """
    translation_table = {}
    for prefix, character in [("", " "), *(("a", letter) for letter in _LETTERS)]:
        text = f"{prefix}{character}a"
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        pre_tokens = (
            tokenizer.pre_tokenizer.pre_tokenize_str(text)
            if tokenizer.pre_tokenizer
            else [(text, None)]
        )
        if len(pre_tokens) == 1 and (
            match := re.fullmatch(f"{prefix}(.*)a", pre_tokens[0][0])
        ):
            translation_table[ord(character)] = match[1]
    return translation_table


@lru_cache(maxsize=1)
def _get_word_token_cache(definition: str) -> _WordTokenCache:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return _WordTokenCache(tokenizer)
