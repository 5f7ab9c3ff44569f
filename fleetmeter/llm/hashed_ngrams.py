"""CRC-32 hashing of every word n-gram in a batch of texts, using Arrow kernels without materializing n-gram strings."""

import zlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetmeter.llm.arrays import (
    ArrowColumn,
    Ragged,
    to_string_array,
    lengths_to_bounds,
)

# All ASCII characters except digits and lowercase letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_DIGIT_BITS = 5


class Ngrams(NamedTuple):
    """The `checksums` of the distinct n-grams of one order, and each text's n-grams as indices into `checksums`."""

    checksums: np.ndarray
    texts: Ragged


def hash_ngrams(texts: ArrowColumn, max_order: int) -> Iterator[Ngrams]:
    """Yield hashed word n-grams for each order from 1 to `max_order`.

    Words are ASCII-lowercased and joined by a space. Null texts have no n-grams.

    Each n-gram is encoded as a pair of dictionary indices: its (n-1)-gram prefix and its last word.
    Only distinct pairs are hashed, by combining the checksums of those two parts.
    """
    # Lowercase before casting, because the ascii_lower kernel misreads a slice that has been cast.
    tokens = pc.split_pattern_regex(
        to_string_array(pc.ascii_lower(texts)).cast(pa.large_binary()), SEPARATORS
    )
    flat_tokens = pc.list_flatten(tokens)
    is_nonempty = pc.binary_length(flat_tokens).to_numpy() > 0
    encoded = pc.dictionary_encode(flat_tokens.filter(is_nonempty))
    words = Ragged(
        encoded.indices.to_numpy(),
        lengths_to_bounds(is_nonempty)[tokens.offsets.to_numpy()],
    )
    word_num_bytes = pc.binary_length(encoded.dictionary).to_numpy()
    word_crcs = np.fromiter(
        map(zlib.crc32, encoded.dictionary.to_numpy(zero_copy_only=False)), np.uint32
    )
    space_prefixed_crcs = crc32_combine(
        np.full_like(word_crcs, zlib.crc32(b" ")), word_crcs, word_num_bytes
    )

    ngrams = Ngrams(word_crcs, words)
    starts = np.arange(len(words.values))
    yield ngrams
    for offset in range(1, max_order):
        has_next = np.ones(len(starts), bool)
        has_next[ngrams.texts.bounds[1:][ngrams.texts.lengths > 0] - 1] = False
        starts = starts[has_next]
        pairs = pc.dictionary_encode(
            ngrams.texts.values[has_next].astype(np.int64) << 32
            | words.values[starts + offset]
        )
        distinct_pairs = pairs.dictionary.to_numpy()
        prefix_ids = distinct_pairs >> 32
        word_ids = distinct_pairs & 0xFFFFFFFF
        ngrams = Ngrams(
            crc32_combine(
                ngrams.checksums[prefix_ids],
                space_prefixed_crcs[word_ids],
                word_num_bytes[word_ids] + 1,
            ),
            Ragged(
                pairs.indices.to_numpy(),
                lengths_to_bounds(np.maximum(words.lengths - offset, 0)),
            ),
        )
        yield ngrams


def crc32_combine(
    left_crcs: np.ndarray, right_crcs: np.ndarray, right_num_bytes: np.ndarray
) -> np.ndarray:
    """Return the CRC-32 of concatenated strings: shift the left CRC by the right length, then XOR the right CRC."""
    for bit_offset in range(
        0, int(right_num_bytes.max(initial=0)).bit_length(), _DIGIT_BITS
    ):
        left_crcs = _crc32_shift(
            left_crcs,
            _build_crc32_shift_tables(bit_offset),
            (right_num_bytes >> bit_offset) % 2**_DIGIT_BITS,
        )
    return left_crcs ^ right_crcs


def _crc32_shift(
    checksums: np.ndarray, tables: np.ndarray, digits: np.ndarray | int
) -> np.ndarray:
    """Shift checksums by table lookup. The shift is linear over GF(2), so the four bytes are looked up separately."""
    shifted = np.zeros_like(checksums)
    table_offset = digits * 1024
    for byte in range(4):
        shifted ^= tables.take(
            table_offset + byte * 256 + (checksums >> 8 * byte & 0xFF)
        )
    return shifted


@cache
def _build_crc32_shift_tables(place: int) -> np.ndarray:
    """For each digit, build the per-byte lookup tables that shift a checksum by `digit << place` bytes."""
    tables = [
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    ]
    if place:
        lower_tables = _build_crc32_shift_tables(place - _DIGIT_BITS)
        step_table = _crc32_shift(lower_tables[-1], lower_tables, 1)
    else:
        step_table = np.array(
            [
                zlib.crc32(b"\0", int(value)) ^ zlib.crc32(b"\0")
                for value in tables[0].flat
            ],
            np.uint32,
        )
    while len(tables) < 2**_DIGIT_BITS:
        tables.append(_crc32_shift(tables[-1], step_table, 0))
    return np.stack(tables)
