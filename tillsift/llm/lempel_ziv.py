"""Per-document steps of substring deduplication: index entries and relative Lempel-Ziv parsing."""

from collections.abc import Sequence
from functools import cache
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

# Ratio of window length to anchor length. Anchors are long enough to distinguish passages, and
# short enough that about window / 3 consecutive windows share one.
ANCHORS_PER_WINDOW = 3
# Sentinel that separates reference blocks and never matches a word.
BLOCK_END = b""


def compute_window_signatures(
    words: Sequence[bytes], window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor and hash of each sliding window. Both depend only on the window's words.

    The anchor is the minimum hash over the window's word n-grams, as in winnowing.
    """
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )
    ngram_size = max(1, window // ANCHORS_PER_WINDOW)
    anchors = _rolling_hashes(hashes, ngram_size)
    n_covered = ngram_size
    while n_covered < window:
        step = min(n_covered - ngram_size + 1, window - n_covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        n_covered = n_covered + step
    return anchors, _rolling_hashes(hashes, window)


def find_duplicate_spans(
    words: Sequence[bytes], blocks: Sequence[Sequence[bytes]], window: int
) -> list[tuple[int, int]]:
    """Return merged (start, stop) spans where at least ``window`` words match a reference block.

    Each Lempel-Ziv factor is the longest match in any block. A purely greedy parse would resume at
    the factor's end, and could miss a long match by splitting it into two short ones. The search
    therefore resumes at the windows that cross that boundary.
    """
    if len(words) < window or not blocks:
        return []
    max_match_len = max(window, *map(len, blocks))
    tokens = list(words)
    for block in blocks:
        tokens += [*block, BLOCK_END]
    tokens += [BLOCK_END] * max_match_len
    # Each distinct word gets a unique id for exact comparison; hashes only locate candidates.
    token_ids = np.fromiter(map({}.setdefault, tokens, count()), np.int64, len(tokens))
    text = token_ids[: len(words)]
    reference = token_ids[len(words) :]
    suffixes = sliding_window_view(reference, max_match_len)
    ref_hashes = _rolling_hashes(reference, window)[: len(suffixes)]
    order = np.argsort(ref_hashes)
    hashes = _rolling_hashes(text, window)
    low, high = (
        np.searchsorted(ref_hashes[order], hashes, side) for side in ("left", "right")
    )
    starts = np.flatnonzero(low < high)

    spans: list[tuple[int, int]] = []
    candidate = 0
    while candidate < len(starts):
        start = int(starts[candidate])
        lookahead = text[start : start + max_match_len]
        is_equal = (
            suffixes[order[low[start] : high[start]], : len(lookahead)] == lookahead
        )
        stop = start + int(
            np.logical_and.accumulate(is_equal, axis=1).sum(axis=1).max()
        )
        if stop - start >= window:
            extends_previous = spans and spans[-1][1] >= start
            spans.append((spans.pop()[0] if extends_previous else start, stop))
        candidate = max(candidate + 1, np.searchsorted(starts, stop - window + 1))
    return spans


def _rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a well-mixed hash for each sliding window of ``width`` values."""
    multipliers = _multipliers(width)
    sums = np.correlate(values.view(np.uint64), multipliers)
    return ((sums ^ sums >> 29) * multipliers[0]).view(np.int64)


@cache
def _multipliers(width: int) -> np.ndarray:
    return np.array([xxh3_64_intdigest(b"%d" % i) | 1 for i in range(width)], np.uint64)
