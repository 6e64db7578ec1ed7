"""Fuzzy hashing of 23-bit words with the perfect binary Golay code.

Every 23-bit word is within Hamming distance three of exactly one of 4096 codewords. A word's fuzzy
hashes are the 12-bit indices that it and its one-bit neighbours decode to (either one or six). Two
words within Hamming distance two have a neighbour in common, so they always share a hash.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
TOLERATED_ERRORS = 2

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_BIT_FLIP_MASKS = np.array([0, *(1 << bit for bit in range(WORD_BITS))])


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    """Build a lookup table of the 2048 error patterns of up to three bits, indexed by syndrome."""
    bit_masks = [1 << bit for bit in range(WORD_BITS)]
    error_patterns = np.array(
        [
            sum(masks)
            for n_errors in range(4)
            for masks in combinations(bit_masks, n_errors)
        ]
    )
    return error_patterns[np.argsort(_compute_syndromes(error_patterns))]


_SYNDROME_TABLE = _build_syndrome_table()


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each word."""
    return (words ^ _SYNDROME_TABLE[_compute_syndromes(words)]) >> _CHECK_BITS


def fuzzy_hashes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (position in ``words``, fuzzy hash) pairs as two parallel arrays."""
    indices = np.sort(decode(words[:, None] ^ _BIT_FLIP_MASKS), axis=1)
    distinct_mask = np.diff(indices, axis=1, prepend=-1) != 0
    return np.nonzero(distinct_mask)[0], indices[distinct_mask]
