"""Word shingles (n-grams) for texts whose words are concatenated in one flat array."""

import numpy as np

from tracelake.llm.batches import concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sliding_windows(
    offsets: np.ndarray, window_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's text index, start and length. A non-empty text shorter than `window_words` is one window."""
    text_lengths = np.diff(offsets)
    lengths = np.minimum(text_lengths, window_words)
    counts = np.where(lengths > 0, text_lengths - lengths + 1, 0)
    return (
        np.repeat(np.arange(len(counts)), counts),
        concat_ranges(offsets[:-1], counts),
        np.repeat(lengths, counts),
    )


def hash_shingles(word_ids: np.ndarray, size: int) -> np.ndarray:
    """Hash the `size` word ids starting at each position. Collisions can only add false-positive candidates."""
    word_ids = word_ids.astype(np.uint64)
    hashes = np.ones(max(0, len(word_ids) - size + 1), np.uint64)
    for offset in range(size):
        hashes *= _HASH_MULTIPLIER
        hashes += word_ids[offset : offset + len(hashes)]
    return hashes
