"""Partial-similarity score of two labels, 0-100, for spotting near-miss categories.

The score aligns the shorter string against windows of the longer one: for
each matching block found by gestalt (Ratcliff-Obershelp) matching, the
window of the longer string starting where that block lines up, as long as
the shorter string, is compared with it, and the best similarity ratio wins.
A label contained in another therefore scores 100.
"""

from __future__ import annotations

from collections import Counter
from difflib import SequenceMatcher


def partial_score(expected: str, candidate: str) -> int:
    """Score of `expected` against `candidate`; 100 for equal strings, 0 if either is empty."""
    if expected == candidate:
        return 100
    if not expected or not candidate:
        return 0
    if len(expected) <= len(candidate):
        short, long = expected, candidate
    else:
        short, long = candidate, expected
    blocks = SequenceMatcher(None, short, long).get_matching_blocks()
    best = 0.0
    for i, j, _ in blocks:
        start = max(0, j - i)
        window = long[start:start + len(short)]
        ratio = SequenceMatcher(None, short, window).ratio()
        if ratio > 0.995:
            return 100
        best = max(best, ratio)
    return int(round(100 * best))


def score_bound(common: int, shorter: int) -> int:
    """The highest score that labels with `common` equal characters can reach.

    A window that matches in n characters has at least that many itself, so its
    ratio is at most 2n / (shorter + n), which grows with n.
    """
    return int(round(100 * (2.0 * common / (shorter + common)))) if common else 0


def best_matches(expected: list[str], candidates: list[str]) -> list[tuple[str, str, int]]:
    """For each expected label, the best candidate (ties to the alphabetically first).

    Candidates are scored in order of their highest possible score, until none
    of the others can reach the best one found.
    """
    letters = [(c, Counter(c)) for c in candidates]
    out = []
    for e in expected:
        own = Counter(e)
        bounds = sorted((-score_bound((own & n).total(), min(len(e), len(c))), c) for c, n in letters)
        best = None
        for bound, c in bounds:
            if best is not None and -bound < best[1]:
                break
            s = partial_score(e, c)
            if best is None or s > best[1] or (s == best[1] and c < best[0]):
                best = (c, s)
        if best is not None:
            out.append((e, best[0], best[1]))
    return out
