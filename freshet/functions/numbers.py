"""Helpers for doubles that may be NaN or infinite, and for deterministic sampling."""

from collections.abc import Sequence

_HASH_RANGE = 2**40


def is_finite(number: str) -> str:
    """Check that a number is finite. Spark sorts NaN above infinity, so one comparison suffices."""
    return f"(abs({number}) < double('Infinity'))"


def finite_or_null(number: str) -> str:
    """Return the number, or null if it is NaN or infinite."""
    return f"CASE WHEN {is_finite(number)} THEN {number} END"


def in_hash_sample(values: Sequence[str], fraction: float, seed: int = 0) -> str:
    """Build a deterministic predicate that samples about `fraction` of the distinct `values`."""
    bucket = f"pmod(xxhash64({seed}L, {', '.join(values)}), {_HASH_RANGE})"
    return f"({bucket} < {int(fraction * _HASH_RANGE)})"
