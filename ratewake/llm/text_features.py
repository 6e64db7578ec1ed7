"""Language-agnostic, document-level features for text classifiers."""

import operator
import string
from collections import Counter

import numpy as np

# Byte classes to count. Two implicit classes follow: other ASCII and non-ASCII.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r\v\f",
    ".,;:",
    "!?",
    "'\"()-",
    "|/\\_=+~^`<>[]{}",
    "#*$%&@",
)
_CLASS_OF_CHARACTER = {
    char: index for index, chars in enumerate(_BYTE_CLASSES) for char in chars
}
_CLASS_OF_BYTE = bytes(
    _CLASS_OF_CHARACTER.get(chr(byte), len(_BYTE_CLASSES) + (byte > 127))
    for byte in range(256)
)
_WORD_LENGTH_LIMITS = (1, 3, 7, 15)
_SHORT_TEXT_WORDS = (10, 200)


def text_features(text: bytes) -> np.ndarray:
    """Extract a bias term, byte class, word length and repetition ratios, and brevity scores.

    All features are in [0, 1], so no scaling is needed. A square root transform stabilizes their
    variance.
    """
    words = text.lower().split()
    lines = [line for line in text.splitlines() if line.strip()]
    n_words = max(len(words), 1)
    word_counts = Counter(words)
    byte_classes = np.frombuffer(text.translate(_CLASS_OF_BYTE), np.uint8)
    length_bins = np.searchsorted(
        _WORD_LENGTH_LIMITS, np.fromiter(map(len, words), np.int64)
    )
    n_distinct_trigrams = len(set(zip(words, words[1:], words[2:], strict=False)))
    features = [
        1,
        *np.bincount(byte_classes, minlength=len(_BYTE_CLASSES) + 2)
        / max(len(text), 1),
        *np.bincount(length_bins, minlength=len(_WORD_LENGTH_LIMITS) + 1) / n_words,
        sum(map(bytes.isalpha, words)) / n_words,
        (len(words) - len(word_counts)) / n_words,
        max(word_counts.values(), default=0) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (max(len(words) - 2, 0) - n_distinct_trigrams) / n_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / max(len(text), 1),
        *(limit / (len(words) + limit) for limit in _SHORT_TEXT_WORDS),
    ]
    return np.sqrt(features, dtype=np.float32)


FEATURE_COUNT = len(text_features(b""))
