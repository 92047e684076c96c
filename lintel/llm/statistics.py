"""Document-level text statistics: counts and ratios."""

import string
from functools import reduce

import numpy as np

from lintel.functions.arrays import (
    mix64,
    segment_ids,
    reduce_segments,
    find_run_offsets,
    sum_segments,
)
from lintel.llm.texts import TextBatch, make_rolling_hasher

SYMBOLS = b"#*$%&|<>"
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "symbol": SYMBOLS,
    "pause": b".,;:",
    "exclamation": b"!?",
    "punctuation": string.punctuation.encode(),
    "non_ascii": bytes(range(128, 256)),
}


def _count_bytes(texts: TextBatch) -> np.ndarray:
    flat_idx = segment_ids(texts.byte_bounds) * 256 + texts.data
    return np.bincount(flat_idx, minlength=len(texts.n_words) * 256).reshape(-1, 256)


def _count_occurrences(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count how often each hash occurs within its own text."""
    salted = hashes + np.repeat(mix64(np.arange(len(offsets) - 1)), np.diff(offsets))
    order = np.argsort(salted)
    occurrences = np.empty(len(salted), np.int64)
    run_lengths = np.diff(find_run_offsets(salted.take(order)))
    occurrences[order] = run_lengths.repeat(run_lengths)
    return occurrences


def _count_distinct(occurrences: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.rint(sum_segments(1 / occurrences, offsets)).astype(np.int64)


def _count_lines(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    line_offsets = texts.line_bounds()
    has_words = np.diff(np.searchsorted(texts.starts, line_offsets)) > 0
    starts = line_offsets[:-1][has_words]
    ends = line_offsets[1:][has_words]
    offsets = np.searchsorted(starts, texts.byte_bounds)
    n_distinct = _count_distinct(
        _count_occurrences(texts.hash_bytes(starts, ends), offsets), offsets
    )
    return np.diff(offsets), np.diff(offsets) - n_distinct


def _count_repeat_words(
    texts: TextBatch, word_hashes: np.ndarray, window_size: int = 8
) -> np.ndarray:
    """Count the words in each text covered by a ``window_size``-word window that occurs more than once in it."""
    window_starts, offsets = texts.windows(window_size)
    duplicate_starts = window_starts[
        _count_occurrences(
            make_rolling_hasher(word_hashes)(window_starts, window_size), offsets
        )
        > 1
    ]
    coverage_deltas = np.zeros(len(word_hashes) + 1, np.int64)
    coverage_deltas[duplicate_starts] += 1
    coverage_deltas[duplicate_starts + window_size] -= 1
    return sum_segments(np.cumsum(coverage_deltas[:-1]) > 0, texts.word_bounds)


def compute_base_counts(texts: TextBatch) -> dict[str, np.ndarray]:
    """Count words, code points in words, ``SYMBOLS``, duplicate lines and words in repeated 8-grams per text."""

    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.flatnonzero(byte_mask).searchsorted(texts.byte_bounds))

    continuation_bytes = count_per_text(texts.data & 0xC0 == 0x80)
    return {
        "n_words": texts.n_words,
        "word_chars": sum_segments(texts.ends - texts.starts, texts.word_bounds)
        - continuation_bytes,
        "n_symbols": count_per_text(
            reduce(np.logical_or, (texts.data == symbol for symbol in SYMBOLS))
        ),
        "n_dup_lines": _count_lines(texts)[1],
        "n_repeat_words": _count_repeat_words(texts, texts.hash_words()),
    }


def compute_text_features(texts: TextBatch) -> dict[str, np.ndarray]:
    """Compute language-agnostic features that need no word list. Ratios with a zero denominator are 0."""
    byte_counts = _count_bytes(texts)
    word_hashes = texts.hash_words()
    offsets = texts.word_bounds
    word_lengths = texts.ends - texts.starts
    occurrences = _count_occurrences(word_hashes, offsets)
    n_lines, n_dup_lines = _count_lines(texts)
    word_bytes = sum_segments(word_lengths, offsets)
    per_byte, per_word, per_line = (
        1 / np.maximum(total, 1) for total in (word_bytes, texts.n_words, n_lines)
    )
    is_punctuation = np.isin(np.arange(256), list(_BYTE_CLASSES["punctuation"]))
    return {
        "words": texts.n_words,
        "words_per_line": texts.n_words * per_line,
        "mean_word_size": word_bytes * per_word,
        "longest_word": reduce_segments(np.maximum, word_lengths, offsets),
        "tiny_word_share": sum_segments(word_lengths == 1, offsets) * per_word,
        "short_word_share": sum_segments(
            (word_lengths == 2) | (word_lengths == 3), offsets
        )
        * per_word,
        "mark_first_share": sum_segments(
            is_punctuation[texts.data[texts.starts]], offsets
        )
        * per_word,
        "mark_last_share": sum_segments(
            is_punctuation[texts.data[texts.ends - 1]], offsets
        )
        * per_word,
        "distinct_word_share": _count_distinct(occurrences, offsets) * per_word,
        "top_word_share": reduce_segments(np.maximum, occurrences, offsets) * per_word,
        "repeat_word_share": _count_repeat_words(texts, word_hashes) * per_word,
        "repeated_line_share": n_dup_lines * per_line,
        **{
            f"{name}_share": byte_counts[:, list(codes)].sum(axis=1) * per_byte
            for name, codes in _BYTE_CLASSES.items()
        },
    }
