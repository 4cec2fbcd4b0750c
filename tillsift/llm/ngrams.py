"""Hashed character n-gram features, feature selection and logistic regression."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, cycle, islice

import numpy as np

SHORTEST, LONGEST = 3, 8
CHARACTERS_AT_ONCE = 1 << 17
BUCKET_BITS = 22
BUCKETS = 1 << BUCKET_BITS
# Knuth's multiplicative hash constant, roughly 2^32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Approximate target L2 norm of a feature vector. The floor stops a single feature from reaching it.
VECTOR_LENGTH, LENGTH_FLOOR = 8.0, 4.0

# Mini-batch AdaGrad on the summed log loss plus an L2 term, PENALTY / 2 * ||weights||^2.
STEPS = 2_000
BATCH_ROWS = 256
LEARNING_RATE = 0.05
PENALTY = 0.1


def hash_ngrams(text: bytes) -> Iterator[np.ndarray]:
    """Yield 32-bit hashes of all n-grams in the lowercased text, with one space around each word.

    Hashes are yielded in chunks, because together they take many times the memory of the text.
    """
    normalised = b" ".join([b"", *text.split(), b""]).decode(errors="replace").lower()
    for start in range(0, len(normalised), CHARACTERS_AT_ONCE):
        chunk = normalised[start : start + CHARACTERS_AT_ONCE + LONGEST - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        hashes_by_length = []
        for offset in range(LONGEST):
            hashes = (
                hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[offset:]
            ) * HASH_MULTIPLIER
            hashes_by_length.append(hashes[:CHARACTERS_AT_ONCE])
        yield np.concatenate(hashes_by_length[SHORTEST - 1 :])


def bucket(ngrams: np.ndarray) -> np.ndarray:
    """Return the bucket index of each n-gram hash."""
    return ngrams >> 32 - BUCKET_BITS


def get_ngram_buckets(text: bytes) -> np.ndarray:
    """Return the bucket indices of the text's n-grams. The result may contain duplicates."""
    chunks = map(bucket, hash_ngrams(text))
    first, second = next(chunks), next(chunks, None)
    if second is None:
        return first
    return np.flatnonzero(bucket_mask(chain([first, second], chunks)))


def bucket_mask(bucket_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Return a boolean mask over all buckets, with the given buckets set."""
    mask = np.zeros(BUCKETS, bool)
    for buckets in bucket_arrays:
        mask[buckets] = True
    return mask


def count_ngrams(text: bytes, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram hashes in the buckets selected by ``mask``, and their counts."""
    selected = [hashes[mask.take(bucket(hashes))] for hashes in hash_ngrams(text)]
    return np.unique(np.concatenate(selected).astype(np.int64), return_counts=True)


def feature_vector(
    features: np.ndarray, ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert n-gram counts to a sparse vector: indices into the sorted ``features``, and values.

    Counts are log-scaled and normalised, so that text length alone does not inflate the score.
    """
    low, high = (np.searchsorted(features, ngrams, side) for side in ("left", "right"))
    values = np.log2(1 + counts[low < high])
    return low[low < high], values * VECTOR_LENGTH / np.sqrt(
        values @ values + LENGTH_FLOOR**2
    )


def log_count_ratios(counts: np.ndarray, masses: np.ndarray) -> np.ndarray:
    """Return the log ratio of each n-gram's smoothed frequency in toxic versus clean texts."""
    clean, toxic = (counts + 1) / masses[:, None]
    return np.log(toxic / clean)


def g_test_scores(counts: np.ndarray, masses: np.ndarray) -> np.ndarray:
    """Return half the G statistic of each column's counts, given the class totals ``masses``."""
    expected = np.maximum(counts.sum(axis=0), 1) * masses[:, None] / masses.sum()
    return (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)


def select_top_features(counts: np.ndarray, masses: np.ndarray, n: int) -> np.ndarray:
    """Return the sorted indices of the ``n`` columns with the highest :func:`g_test_scores`."""
    return np.sort(np.argsort(-g_test_scores(counts, masses), kind="stable")[:n])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    vectors: Sequence[np.ndarray], scales: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on scaled sparse vectors, and return the weights and intercept.

    Each vector is a structured array with ``place`` (feature index) and ``value`` fields.
    """
    if len(set(targets.tolist())) < 2:
        n_toxic = targets.sum()
        return np.zeros(len(scales)), float(
            np.log((n_toxic + 0.5) / (len(targets) - n_toxic + 1))
        )
    # Model the intercept as an extra feature whose magnitude matches the norm of all the others.
    scales = np.append(scales, VECTOR_LENGTH)
    weights = np.zeros_like(scales)
    sum_sq_gradients = np.full_like(scales, 1e-4)
    n_batches = -(-len(targets) // BATCH_ROWS)
    for batch_index in islice(cycle(range(n_batches)), STEPS):
        batch = vectors[batch_index::n_batches]
        batch_targets = targets[batch_index::n_batches]
        entries = np.frombuffer(b"".join(batch), batch[0].dtype)
        indices = entries["place"].astype(np.intp)
        values = entries["value"].astype(float)
        rows = np.repeat(np.arange(len(batch)), list(map(len, batch)))
        coefs = weights * scales
        logits = np.bincount(rows, values * coefs[indices], len(batch)) + coefs[-1]
        errors = (sigmoid(logits) - batch_targets) / len(batch)
        coef_grads = np.bincount(indices, values * errors[rows], len(scales) - 1)
        gradient = np.append(
            coef_grads, errors.sum()
        ) * scales + PENALTY * weights / len(targets)
        sum_sq_gradients += gradient**2
        weights -= LEARNING_RATE * gradient / np.sqrt(sum_sq_gradients)
    return weights[:-1], float(weights[-1] * scales[-1])
