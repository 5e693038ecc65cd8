"""Sets of word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np

# ASCII capitals in lower case; all other bytes as they are.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4F)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of all texts, and how many words each text has."""
    parts = [text.encode().translate(LOWER) for text in texts]
    data = np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)
    space = IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(p) + 1 for p in parts])
    counts = np.diff(np.searchsorted(starts, text_ends, "right"), prepend=0)
    if not len(starts):
        return np.empty(0, np.uint64), counts
    lengths = ends - starts
    signs = data[~space].astype(np.uint64) + np.uint64(1)
    first = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(int(lengths.max()), BYTE_BASE))
    signs *= powers[np.arange(len(signs)) - np.repeat(first, lengths)]
    return mix(np.add.reduceat(signs, first)), counts


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.
    A text with fewer words gives its whole sequence; one without words, nothing."""
    words, counts = hash_words(texts)
    out, at = [], 0
    for n in counts.tolist():
        own = words[at : at + n]
        at += n
        runs = max(n - width + 1, min(n, 1))
        hashed = np.full(runs, n if n < width else width, np.uint64)
        for i in range(min(n, width)):
            hashed = hashed * WORD_BASE + own[i : i + runs]
        out.append(np.unique(mix(hashed).view(np.int64)))
    return out
