"""Content-defined cuts of text by a gear rolling hash.

The hash of a position depends on the few bytes before it only, so equal passages are cut alike
wherever they stand, and an insertion moves the cuts near it but none further on. Cuts are taken
behind white space, so a chunk holds whole words.
"""

from __future__ import annotations

import numpy as np

# Bytes of ASCII white space: tab, line feed, vertical tab, form feed, carriage return, blank.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def _gear_table() -> np.ndarray:
    """One pseudo-random 32-bit number for each byte value (multiply and xor-shift mixing)."""
    x = np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((x ^ (x >> np.uint64(27))) >> np.uint64(32)).astype(np.uint32)


GEAR = _gear_table()


def rolling_hash(data: np.ndarray, window: int) -> np.ndarray:
    """For each byte the gear sum of the last ``window`` (a power of two up to 32) bytes."""
    h = GEAR[data]
    step = 1
    while step < window:
        nxt = h.copy()
        nxt[step:] += h[:-step] << np.uint32(step)
        h, step = nxt, step * 2
    return h


def cut_points(text: bytes, mean_words: int, window: int) -> list[int]:
    """Ends of the chunks of ``text``: one white space in ``mean_words``, and the end of the text."""
    if not text:
        return []
    data = np.frombuffer(text, np.uint8)
    spaces = np.flatnonzero(SPACE[data])
    # The bits just below the window's width depend on all of its bytes.
    low = (rolling_hash(data, window)[spaces] >> np.uint32(max(0, window - 16))) & np.uint32(0xFFFF)
    ends = (spaces[low < 65536 // mean_words] + 1).tolist()
    if not ends or ends[-1] != len(text):
        ends.append(len(text))
    return ends


def sure_cut_points(text: bytes, words: int, window: int) -> list[int]:
    """Starts of words to cut at, at least one in any ``words`` successive ones, and the end of the text.

    A cut is where the rolling hash is the least of some ``words`` successive word starts.
    """
    if not text:
        return []
    data = np.frombuffer(text, np.uint8)
    blank = SPACE[data]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:])
    # The bits just below the window's width depend on all of its bytes.
    low = (rolling_hash(data, window)[starts] >> np.uint32(max(0, window - 16))) & np.uint32(0xFFFF)
    ends, full = [], len(starts) - words + 1
    if full > 0:
        least = np.minimum.reduce([low[i:i + full] for i in range(words)])
        cut = np.zeros(len(starts), bool)
        for i in range(words):
            cut[i:i + full] |= low[i:i + full] == least
        ends = (starts[cut] + 1).tolist()
    return [*ends, len(text)]
