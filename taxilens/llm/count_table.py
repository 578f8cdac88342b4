"""Counts of 64-bit keys in sorted arrays that workers map into memory.

Every task counts its own keys first. The counts then meet by the leading
bits of their keys, each part is merged into one sorted array and written as a
file to the shared folder. A frequent key is one number per task on the way,
and the number of files grows with the input, so no part outgrows a task.

Reading maps the files into memory: only the pages that lookups touch are
loaded, and all workers of a machine share them. In a store that cannot be
mapped, a part is read whole when it is first needed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame

#: Keys that a task gathers before it counts them.
GATHERED = 1 << 22
#: Counts up to which it is recorded how many keys have them.
CLASSES = 4

_PART = "part int, packed binary"
_FILE = "part int, path string, keys long, total long, classes array<long>"


def _planes(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then their second bytes, and so on; zeros together compress well."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _pack(keys: np.ndarray, counts: np.ndarray) -> bytes:
    return _planes(np.diff(keys, prepend=np.uint64(0))) + _planes(counts)


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = np.frombuffer(packed, dtype=np.uint8).reshape(2, 8, -1).transpose(0, 2, 1).copy().view("<u8")[..., 0]
    return np.cumsum(steps, dtype=np.uint64), counts


def _part_of(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), dtype=np.int64)


def _counted(arrays: Iterable[np.ndarray], bits: int) -> Iterator[pd.DataFrame]:
    """The distinct keys of a task with their counts, packed by part."""

    def packed() -> pd.DataFrame:
        keys, counts = np.unique(np.concatenate(waiting), return_counts=True)
        parts = _part_of(keys, bits)
        cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(keys)]
        rows = [(int(parts[a]), _pack(keys[a:b], counts[a:b])) for a, b in zip(cuts, cuts[1:], strict=False) if a < b]
        return pd.DataFrame(rows, columns=["part", "packed"])

    waiting: list[np.ndarray] = []
    for keys in arrays:
        waiting.append(keys)
        if sum(map(len, waiting)) >= GATHERED:
            yield packed()
            waiting = []
    if waiting:
        yield packed()


@lru_cache(maxsize=4096)
def _mapped(path: str, keys: int, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    system, place = FileSystem.from_uri(path)
    if isinstance(system, LocalFileSystem):
        data = np.memmap(place, dtype=np.uint8, mode="r")
    else:
        data = np.frombuffer(system.open_input_file(place).read(), dtype=np.uint8)
    return data[: 8 * keys].view("<u8"), data[8 * keys :].view(dtype)


@dataclass(frozen=True)
class CountTable:
    """Sorted keys with their counts; a key's rank is its place among all keys."""

    bits: int
    dtype: str
    #: ``(part, path, number of keys, rank of its first key)`` of every part that has keys.
    files: tuple[tuple[int, str, int, int], ...]
    keys: int
    total: int
    #: How many keys occur once, twice, and so on.
    classes: tuple[int, ...]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and count of each key; -1 and 0 for one that is not there."""
        order = np.argsort(keys)
        wanted = keys[order]
        ranks, counts = np.full(len(keys), -1, dtype=np.int64), np.zeros(len(keys), dtype=self.dtype)
        parts = _part_of(wanted, self.bits)
        lows = np.searchsorted(parts, [part for part, *_ in self.files])
        highs = np.searchsorted(parts, [part for part, *_ in self.files], side="right")
        for (_, path, size, first), low, high in zip(self.files, lows, highs, strict=True):
            if low < high:
                stored, numbers = _mapped(path, size, self.dtype)
                at = np.minimum(np.searchsorted(stored, wanted[low:high]), size - 1)
                hit = stored[at] == wanted[low:high]
                ranks[order[low:high][hit]] = first + at[hit]
                counts[order[low:high][hit]] = numbers[at[hit]]
        return ranks, counts

    def each_part(self, spark) -> DataFrame:
        """The files as a table, one task each, for jobs that read all keys."""
        rows = [(path, size) for _, path, size, _ in self.files]
        return spark.createDataFrame(rows, "path string, keys long").repartition(max(1, len(rows)), "path")

    def read_part(self, path: str, size: int) -> tuple[np.ndarray, np.ndarray]:
        return _mapped(path, size, self.dtype)


def count_keys(
    source: DataFrame, keys_of: Callable[[Iterator[pd.DataFrame]], Iterable[np.ndarray]], bits: int, folder: str,
    dtype: str = "<u8", judged: Callable[[np.ndarray], np.ndarray] | None = None,
) -> CountTable:
    """Count all keys that ``keys_of`` finds in the batches of ``source`` and store them in ``folder``.

    There are ``2 ** bits`` parts. ``dtype`` is how counts are stored.
    ``judged`` picks the keys that enter ``classes``. Only one row per part reaches the driver.
    """

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        keys, counts = (np.concatenate(side) for side in zip(*map(_unpack, group["packed"]), strict=True))
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        keys, counts = keys[starts], np.add.reduceat(counts, starts)
        # A task that runs again writes a file of its own; the row below names the one that counts.
        path = f"{folder}/{uuid.uuid4().hex}.bin"
        system, place = FileSystem.from_uri(path)
        if isinstance(system, LocalFileSystem):
            system.create_dir(place.rpartition("/")[0])
        with system.open_output_stream(place) as out:
            out.write(keys.astype("<u8").tobytes())
            out.write(counts.astype(dtype).tobytes())
        few = counts[(counts <= CLASSES) & (True if judged is None else judged(keys))].astype(np.int64)
        row = (group["part"].iloc[0], path, len(keys), int(counts.sum()), np.bincount(few, minlength=CLASSES + 1)[1:])
        return pd.DataFrame([row], columns=["part", "path", "keys", "total", "classes"])

    counted = source.mapInPandas(lambda batches: _counted(keys_of(batches), bits), _PART)
    found = sorted(counted.groupBy("part").applyInPandas(merge, _FILE).collect(), key=lambda row: row["part"])
    ranks = np.cumsum([0, *(row["keys"] for row in found)]).tolist()
    files = tuple((row["part"], row["path"], row["keys"], rank) for row, rank in zip(found, ranks, strict=False))
    classes = np.sum([row["classes"] for row in found], axis=0).tolist() if found else [0] * CLASSES
    return CountTable(bits, dtype, files, ranks[-1], sum(row["total"] for row in found), tuple(classes))
