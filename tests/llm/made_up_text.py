"""Invented prose for tests."""

WORDS = "river stone lamp garden silver window paper cloud engine bridge candle forest harbor island jacket kettle".split()


def prose(seed: int, n: int) -> str:
    """``n`` invented words that depend on the seed."""
    return " ".join(f"{WORDS[(seed * 7 + i * i) % len(WORDS)]}{(seed * 31 + i) % 97}" for i in range(n))
