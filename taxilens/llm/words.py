"""Words of many texts as 64-bit hashes, computed for a whole batch at a time.

A word is a run of anything but a space, a tab or a line break. Equal words
have equal hashes wherever they stand; different words differ, but for a
chance of about one in 2 ** 60 per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd

_SPACE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES[_SPACE] = 0
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_VALUES = _VALUES[_LOWER]
#: Powers of the base and of its inverse modulo 2 ** 64, made longer as texts need it.
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes; different ones stay different."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def unmix(hashes: np.ndarray) -> np.ndarray:
    """What ``mix`` was given."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(pow(0xD6E8FEB86659FD93, -1, 2**64))
    return hashes ^ (hashes >> np.uint64(32))


def _powers_up_to(size: int) -> list[np.ndarray]:
    if len(_powers[0]) < size:
        for i, factor in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(size, 1 << 20), factor, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def stretch_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each stretch of ``values`` (64-bit, changed in place), from its start to the next one; zeros at its end don't count."""
    powers, inverse = _powers_up_to(len(values))
    values *= powers[: len(values)]
    return mix(np.add.reduceat(values, starts) * inverse[starts])


def word_hashes(texts: Sequence[bytes | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in their order, and the number of words of each text.

    With ``lower``, the letters A-Z count as a-z. None has no words.
    """
    texts = [text or b"" for text in texts]
    codes = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    space = _SPACE[codes]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    ends = np.cumsum([len(text) + 1 for text in texts])
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return np.empty(0, dtype=np.uint64), counts
    return stretch_hashes((_LOWER_VALUES if lower else _VALUES)[codes], starts), counts


def text_batches(batches: Iterable[pd.DataFrame], size: int = 1 << 20) -> Iterator[pd.DataFrame]:
    """The batches of a task cut so that their ``text`` (bytes) holds about ``size`` bytes, one text at least."""
    for batch in batches:
        lengths = np.array([len(text or b"") + 1 for text in batch["text"]], dtype=np.int64)
        part = np.cumsum(lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        for low, high in zip(cuts, cuts[1:], strict=False):
            if low < high:
                yield batch.iloc[low:high]
