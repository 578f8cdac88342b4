"""Periodic runs of words: passages that repeat one stretch of words over and over.

A run is a stretch of consecutive words with smallest period ``q`` (words
``q`` apart are equal) that covers at least two periods and cannot be extended
on either side. All runs of a text are found by string synchronising sets:

1. *Small periods* are read off directly, by comparing the text with itself
   shifted by 1 to 5 words.
2. *Scales.* For each ``t`` = 2, 4, 8, ... some positions are selected: those
   where the smallest hash of the next ``t + 1`` windows of ``t`` words stands
   first or last. Whether a position is selected depends only on the ``2 t``
   words that follow it (its context), so a repeated passage has its positions
   at the same places each time. Windows inside highly periodic regions
   (period up to ``t / 3``) take no part; this keeps the positions sparse.
3. *Proposals.* Two selected positions with equal contexts, ``3 t`` to
   ``6 t`` words apart, propose their distance as a period. The proposal is
   extended word by word to the run around it, or dropped.
4. *Periodic regions.* What step 2 leaves out are runs whose periods are
   themselves highly periodic. They lie where two regions of the same small
   period meet, and are proposed from such meetings.

The work on a text of ``n`` words grows with ``n log n``. Texts are handled
one by one inside the tasks of a scan; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.words import mix, text_batches, word_hashes

#: Shortest run that counts, in words.
LEAST_WORDS = 12
#: Periods that are read off by comparing the text with itself.
DIRECT = 5
_TAKEN_OUT = np.uint64(2**64 - 1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of True."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], same.view(np.int8), [0]))))
    return edges[::2], edges[1::2]


def _extend(words: np.ndarray, start: int, end: int, period: int) -> tuple[int, int]:
    """The largest range around ``start:end`` in which each word equals the one ``period`` later."""
    step = 32
    while end + period < len(words):
        ahead = words[end + period : end + period + step]
        differs = np.flatnonzero(words[end : end + len(ahead)] != ahead)
        if len(differs):
            end += int(differs[0])
            break
        end, step = end + len(ahead), 2 * step
    step = 32
    while start > 0:
        low = max(0, start - step)
        differs = np.flatnonzero(words[low:start] != words[low + period : start + period])
        if len(differs):
            start = low + int(differs[-1]) + 1
            break
        start, step = low, 2 * step
    return start, end


def _selected(windows: np.ndarray, scale: int, found: list[tuple[int, int, int]]) -> np.ndarray:
    """Positions of the synchronising set of this scale, given the hashes of all windows of ``scale`` words."""
    periodic = [(start, end) for start, end, q in found if 3 * q <= scale and end - start >= scale]
    if periodic:
        starts, ends = np.array(periodic).T
        depth = np.zeros(len(windows) + 1, dtype=np.int64)
        np.add.at(depth, starts, 1)
        np.add.at(depth, ends - scale + 1, -1)
        windows = np.where(np.cumsum(depth[:-1]) > 0, _TAKEN_OUT, windows)
    least, width = windows, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], least[1:])
    ends_here = (least == windows[: len(least)]) | (least == windows[scale : scale + len(least)])
    return np.flatnonzero(ends_here & (least != _TAKEN_OUT))


def _proposals(contexts: np.ndarray, places: np.ndarray, scale: int) -> list[tuple[int, int]]:
    """``(period, position)`` of equal contexts that are 3 to 6 scales apart, sorted.

    Contexts and positions share one number, so one plain sort brings equal
    contexts together in their order. The bits that this costs can only add
    proposals, which are checked word by word.
    """
    bits = np.uint64(int(places[-1]).bit_length()) if len(places) else np.uint64(0)
    merged = np.sort((contexts[places] >> bits << bits) | places.astype(np.uint64))
    contexts, places = merged >> bits, (merged & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    result: list[tuple[int, int]] = []
    for lag in range(1, len(places)):
        apart = places[lag:] - places[:-lag]
        near = (contexts[lag:] == contexts[:-lag]) & (apart < 6 * scale)
        if not near.any():
            break
        near &= apart >= 3 * scale
        result += zip(apart[near].tolist(), places[:-lag][near].tolist(), strict=True)
    return sorted(result)


def _where_regions_meet(words: np.ndarray, found: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Runs ``start, end, period`` around the places where two regions of one small period ``q`` meet.

    The periods of such runs differ by multiples of ``q``: any that brings the
    end of the first region into step with the start of the second.
    """
    regions = sorted((q, start, end) for start, end, q in found if end - start >= 6 * q)
    for (q, start, end), (other, start2, end2) in zip(regions, regions[1:], strict=False):
        if q != other or start2 > end:
            continue
        tail = np.tile(words[end - q : end], 2)
        head = words[start2 : start2 + q]
        for shift in np.flatnonzero(tail[:q] == head[0]).tolist():
            if np.array_equal(tail[shift : shift + q], head):
                first = (start2 - end - shift) % q
                for period in range(first + 2 * q, min(end - start, end2 - start2) + 1, q):
                    low, high = _extend(words, max(start, start2 - period), min(end, end2 - period), period)
                    yield low, high + period, period


def periodic_runs(words: np.ndarray, longest: int | None = None, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs of a sequence of word hashes as rows ``start, length, period``, sorted.

    ``longest`` bounds the length of a run where it is known, as when
    ``words`` holds several texts with a word of its own between them.
    """
    longest = len(words) if longest is None else longest
    found: list[tuple[int, int, int]] = []
    for period in range(1, min(DIRECT, longest // 2) + 1):
        starts, ends = _stretches(words[:-period] == words[period:])
        kept = ends - starts >= min(3 * period, max(least, 2 * period) - period)
        found += zip(starts[kept].tolist(), (ends[kept] + period).tolist(), [period] * int(kept.sum()), strict=True)
    windows, scale = mix(words[:-1] * _FACTOR + words[1:]), 2
    while 6 * scale <= longest:
        contexts = mix(windows[:-scale] * _FACTOR + windows[scale:])
        last = (0, 0, 0)
        for period, place in _proposals(contexts, _selected(windows, scale, found), scale):
            if period == last[2] and place < last[1]:
                continue
            low, high = _extend(words, place, place, period)
            last = (low, max(high, place + 1), period)
            if high - low >= period:
                found.append((low, high + period, period))
        windows, scale = contexts, 2 * scale
    smallest: dict[tuple[int, int], int] = {}
    for start, end, period in sorted(found, key=lambda run: -run[2]):
        smallest[start, end] = period
    for start, end, period in list(_where_regions_meet(words, [(*ends, q) for ends, q in smallest.items()])):
        smallest[start, end] = min(period, smallest.get((start, end), period))
    kept = [(s, e - s, q) for (s, e), q in smallest.items() if e - s >= max(least, 2 * q)]
    return np.array(sorted(kept, key=lambda run: (run[0], run[2])), dtype=np.int64).reshape(-1, 3)


def find_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs`` (``doc_id``, ``text``).

    ``runs`` holds ``start, length, period`` in words of every run of at least
    ``least`` words, by start, then period. ``collapsed`` is the text with the
    first period of each run only, its words joined by one space. A NULL or
    empty text has no runs and collapses to an empty text. Rows with a NULL or
    repeated ``doc_id`` are handled like any other, columns beside the two are
    ignored, and an empty table gives no rows.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            by_length = whole.iloc[np.argsort([len(text or b"") for text in whole["text"]], kind="stable")]
            for batch in text_batches([by_length]):
                yield _runs_of(batch, least)

    kind = "array<struct<start:long,length:long,period:long>>"
    found = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        rows, f"doc_id long, runs {kind}, collapsed binary"
    )
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def _runs_of(batch: pd.DataFrame, least: int) -> pd.DataFrame:
    """Runs and collapsed texts of a batch; a word of its own between the texts keeps runs apart."""
    hashes, counts = word_hashes(batch["text"])
    ends = np.cumsum(counts + 1)
    words = np.insert(hashes, np.cumsum(counts), mix(np.arange(len(counts), dtype=np.uint64)))
    found = periodic_runs(words, int(counts.max()), least)
    owner = np.searchsorted(ends, found[:, 0], side="right")
    bounds = np.searchsorted(owner, np.arange(len(counts) + 1))
    runs, collapsed = [], []
    for i, text in enumerate(batch["text"]):
        own = found[bounds[i] : bounds[i + 1]] - (int(ends[i] - counts[i] - 1), 0, 0)
        kept = (text or b"").split()
        if len(own):
            repeated = np.zeros(len(kept) + 1, dtype=np.int64)
            np.add.at(repeated, own[:, 0] + own[:, 2], 1)
            np.add.at(repeated, own[:, 0] + own[:, 1], -1)
            kept = compress(kept, (np.cumsum(repeated[:-1]) == 0).tolist())
        runs.append([{"start": s, "length": n, "period": q} for s, n, q in own.tolist()])
        collapsed.append(b" ".join(kept))
    return pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "runs": runs, "collapsed": collapsed})


def summarise_runs(found: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and digests of the runs and the collapsed text of every document.

    The longest run with the smallest start, then period, counts; its columns
    are NULL without runs. ``exponent_milli`` is how often it repeats, in thousandths.
    """
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("back"), (-r["period"]).alias("period")))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.back")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
