"""Brute-force reference implementations of the library's optimised algorithms."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from os.path import commonprefix


def edit_distance(left: str, right: str, limit: int) -> int | None:
    """Return the Levenshtein distance by exhaustive search, or None if it exceeds ``limit``."""
    if left == right:
        return 0
    if limit == 0:
        return None
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    suffix_pairs = [(left[1:], right), (left, right[1:]), (left[1:], right[1:])]
    distances = [
        distance
        for pair in suffix_pairs
        if (distance := edit_distance(*pair, limit - 1)) is not None
    ]
    return min(distances) + 1 if distances else None


def area_under_roc(labels_and_scores) -> float:
    """Return ROC AUC, the probability that a positive outscores a negative, ignoring null labels."""
    positives = [score for label, score in labels_and_scores if label is True]
    negatives = sorted(score for label, score in labels_and_scores if label is False)
    doubled_u_statistic = sum(
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    )
    return doubled_u_statistic / (2 * len(positives) * len(negatives))
