"""Dictionary-free text features based on character, word, line and repetition statistics."""

import math
import string
from collections import Counter

import numpy as np

# Character classes by byte. All unlisted bytes, including lowercase letters and non-ASCII characters, are class 0.
_PUNCTUATION_CLASSES = (".", "!?", ",;:", "'\"()-", "#$%&*+/<=>@[\\]^_`{|}~")
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t\r\v\f",
    "\n",
    *_PUNCTUATION_CLASSES,
)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES, start=1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(0x100)
)
_LETTER, _CAPITAL, _DIGIT, _SPACE, _NEWLINE, _STOP, *_ = range(len(_CHAR_CLASSES) + 1)
# Inclusive thresholds in bytes. Short words are mostly function words; long ones are rarely real words.
_SHORT_WORD_LENGTH = 3
_LONG_WORD_LENGTH = 20

FEATURE_NAMES = (
    *"letters capitals digits spaces newlines stops exclamations commas quotes symbols".split(),
    *"length word_length word_length_spread short_words long_words capitalised_words unlettered_words".split(),
    *"marked_words doubled_marks repeated_words commonest_word repeated_pairs repeated_triples".split(),
    *"line_length repeated_lines closed_lines".split(),
)


def extract_text_features(text: bytes) -> np.ndarray:
    """Return the feature vector of a full UTF-8 text, in :data:`FEATURE_NAMES` order.

    Each feature is a fraction or a log-scaled size. A text with no words returns all zeros.
    """
    words = text.split()
    if not words:
        return np.zeros(len(FEATURE_NAMES), np.float32)
    char_classes = np.frombuffer(
        (b"\n%b\n" % text).translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    is_whitespace = (char_classes == _SPACE) | (char_classes == _NEWLINE)
    bounds = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    lengths = bounds[1::2] - bounds[::2]
    first_classes = char_classes[bounds[::2] + 1]
    last_classes = char_classes[bounds[1::2]]
    mean_length = int(lengths.sum()) / len(words)
    is_punctuation = char_classes >= _STOP
    word_masks = (
        lengths <= _SHORT_WORD_LENGTH,
        lengths >= _LONG_WORD_LENGTH,
        first_classes == _CAPITAL,
        first_classes >= _DIGIT,
        last_classes >= _STOP,
    )
    word_counts = Counter(words)
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    features = [
        *(
            np.bincount(char_classes[1:-1], minlength=len(_CHAR_CLASSES) + 1)
            / len(text)
        ).tolist(),
        math.log1p(len(words)),
        math.log(mean_length),
        math.log1p(max(int(lengths @ lengths) / len(words) - mean_length**2, 0)),
        *(np.count_nonzero(mask) / len(words) for mask in word_masks),
        np.count_nonzero(is_punctuation[1:] & is_punctuation[:-1]) / len(text),
        1 - len(word_counts) / len(words),
        max(word_counts.values()) / len(words),
        *(_repeated_ngram_fraction(words, n) for n in (2, 3)),
        math.log1p(len(words) / len(lines)),
        1 - len(set(lines)) / len(lines),
        sum(line[-1] in b'.!?"' for line in lines) / len(lines),
    ]
    return np.array(features, np.float32)


def _repeated_ngram_fraction(words: list[bytes], n: int) -> float:
    """Return the fraction of word n-grams that duplicate an earlier one."""
    num_ngrams = len(words) - n + 1
    return (
        1 - len(set(zip(*(words[shift:] for shift in range(n))))) / num_ngrams
        if num_ngrams > 0
        else 0.0
    )
