"""Documents packed into training sequences with lexically close neighbours.

Every document is tokenised and ends with an end mark. Its full windows become
sequences of their own. The remainders are packed together: a seed fills its
window with the unused documents that a BM25 inverted index ranks closest to
it; the last one is cut to fit and its rest opens the next window, so windows
are full.

The index is sharded. Before that, the remainders meet their neighbours across
all shards: each one stands in the postings of its most telling tokens, next to
the texts that share most of the others, and joins the closest of them in the
posting list where that one meets its own closest text. The lists are
range-partitioned, so close texts share a shard, and every shard holds about the
same number of tokens, however many documents may be alike. Document frequencies
are counted over all remainders.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.tables import documents, limit_batches, settle, small_batches
from taxilens.llm.words import stretch_hashes

WINDOW = 2048
END = 1
#: Tokens that one shard of the index holds, about.
SHARD_TOKENS = 2_000_000
#: Tokens of a seed that query the index.
QUERY_TOKENS = 8
#: Following texts of a posting list that each text is compared with.
FOLLOWING = 4
#: What is left at the end of a shard is cut into windows of powers of two down to this.
SMALLEST_WINDOW = 128
#: Words whose ids each Python worker remembers.
REMEMBERED_WORDS = 2_000_000
#: Bits of a word's hash that say where it is looked up.
SLOT_BITS = 22
#: Characters that are looked up at a time, about.
ENCODED_CHARACTERS = 1 << 18
K1, B = 1.2, 0.75

# Kinds of characters. Only those that have long been assigned are told apart, as the tokenizer's tables may be older or newer.
_UNSURE, _LETTER, _OTHER, _BLANK, _SPACE = range(5)


def _kind(char: str) -> int:
    if char.isspace() and not "\x1c" <= char <= "\x1f":  # white space as the tokenizer's own splitter sees it
        return _BLANK if char == " " else _SPACE
    old, new = unicodedata.ucd_3_2_0.category(char), unicodedata.category(char)
    return _UNSURE if old != new or old == "Cn" else _LETTER if old[0] == "L" else _OTHER


_KINDS = np.array([_kind(chr(code)) for code in range(1 << 16)], dtype=np.uint8)
#: Where a long text may be cut: before a blank between two words.
_GAP = re.compile(r"(?<=\S) (?=\S)")


def word_starts(codes: np.ndarray, openings: np.ndarray) -> np.ndarray:
    """Which characters of joined texts open a part that the tokenizer can encode on its own.

    No token crosses these bounds: white space opens a part, and its last
    character another one, which a blank shares with the word behind it. What
    follows the letters of a word is a part too, so a word is the same one
    before a comma and a full stop. ``openings`` marks the first character of
    each text, and the end.
    """
    kinds = _KINDS[np.minimum(codes, len(_KINDS) - 1)]
    space = kinds >= _BLANK
    before, after = kinds[:-1], kinds[1:]
    starts = openings[:-1].copy()
    starts[1:] |= (space[1:] & ~space[:-1]) | ((before == _SPACE) & ~space[1:]) | ((before == _LETTER) & (after == _OTHER))
    starts[1:-1] |= space[:-2] & space[1:-1] & ~space[2:] & ~openings[2:-1]
    return starts


class Growing:
    """An array that values are added to."""

    def __init__(self, kind: type):
        self.values, self.size = np.empty(1 << 10, dtype=kind), 0

    def add(self, new: np.ndarray) -> None:
        end = self.size + len(new)
        if end > len(self.values):
            self.values = np.concatenate([self.values[: self.size], np.empty(max(end, len(self.values)), dtype=self.values.dtype)])
        self.values[self.size : end] = new
        self.size = end


class WordEncoder:
    """Token ids of whole texts, looked up word by word; words repeat far more than texts do.

    Words are told apart by 64-bit hashes, for many texts at a time.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.splitter, self.model = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer, self.tokenizer.model
        self.marks = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        longest_first = sorted(self.marks, key=len, reverse=True)
        self.mark = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if self.marks else None
        self._forget()

    def _forget(self) -> None:
        # By the last bits of a hash: the number of the word last seen with them, or 0, which is no word.
        self.numbers = np.zeros(1 << SLOT_BITS, dtype=np.int32)
        self.hashes, self.sizes = Growing(np.uint64), Growing(np.int32)
        self.begins, self.ids = Growing(np.int64), Growing(np.uint32)
        for column in (self.hashes, self.sizes, self.begins):
            column.add(np.zeros(1))

    def parts(self, text: str) -> list[str]:
        """A text in parts of limited size; the tokenizer's marks are parts of their own."""
        parts = self.mark.split(text) if self.mark is not None and self.mark.search(text) else [text]
        return parts if len(text) <= ENCODED_CHARACTERS else [piece for part in parts for piece in _pieces(part)]

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        parts = [self.parts(text or "") for text in texts]
        ids = self._encode_parts(chain.from_iterable(parts))
        for own in parts:
            yield next(ids) if len(own) == 1 else np.concatenate(list(islice(ids, len(own))))

    def _encode_parts(self, parts: Iterable[str]) -> Iterator[np.ndarray]:
        group, size = [], 0
        for part in parts:
            group.append(part)
            size += len(part)
            if size >= ENCODED_CHARACTERS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, parts: list[str]) -> list[np.ndarray]:
        text = "".join(parts)
        if not text:
            return [np.empty(0, dtype=np.uint32)] * len(parts)
        codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
        ends = np.cumsum([len(part) for part in parts])
        openings = np.zeros(len(codes) + 1, dtype=bool)
        openings[0] = openings[ends] = True
        first = word_starts(codes, openings)
        for part, end in zip(parts, ends, strict=True):
            if part in self.marks:
                first[end - len(part) + 1 : end] = False
        starts = np.flatnonzero(first)
        numbers = self._numbers(text, starts, stretch_hashes(codes + np.uint64(1), starts))
        sizes = self.sizes.values[numbers]
        behind = np.cumsum(sizes)
        places = np.arange(behind[-1]) + np.repeat(self.begins.values[numbers] - behind + sizes, sizes)
        bounds = np.append(0, behind)[np.searchsorted(starts, ends)]
        return np.split(self.ids.values[places], bounds[:-1])

    def _numbers(self, text: str, starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The numbers of the words that start there; new ones are encoded first."""
        if self.hashes.size > REMEMBERED_WORDS or self.ids.size > 8 * REMEMBERED_WORDS:
            self._forget()
        slots = (hashes & np.uint64(len(self.numbers) - 1)).astype(np.int64)
        numbers = self.numbers[slots]
        fresh = np.flatnonzero((self.hashes.values[numbers] != hashes) | (numbers == 0))
        if len(fresh):
            new, at, which = np.unique(hashes[fresh], return_index=True, return_inverse=True)
            at = fresh[at]
            ends = np.append(starts[1:], len(text))
            numbers[fresh] = self.hashes.size + which
            self.numbers[slots[at]] = numbers[at]
            self.hashes.add(new)
            self._add([text[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
        return numbers

    def _add(self, words: list[str]) -> None:
        found = [self._word_ids(word) for word in words]
        sizes = np.array([len(ids) for ids in found])
        self.begins.add(self.ids.size + np.cumsum(sizes) - sizes)
        self.sizes.add(sizes)
        self.ids.add(np.fromiter(chain.from_iterable(found), dtype=np.uint32))

    def _word_ids(self, word: str) -> list[int]:
        """The ids by the tokenizer's own steps; for single words its ``encode`` takes twice as long."""
        if word in self.marks:
            return [self.tokenizer.token_to_id(word)]
        if self.normalizer is not None:
            word = self.normalizer.normalize_str(word)
        return [token.id for piece, _ in self.splitter.pre_tokenize_str(word) for token in self.model.tokenize(piece)]


def _pieces(text: str) -> Iterator[str]:
    """A long text cut between words."""
    at = 0
    while gap := _GAP.search(text, at + ENCODED_CHARACTERS):
        yield text[at : gap.start()]
        at = gap.start()
    yield text[at:]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def cut_windows(docs: DataFrame, path: str, keep_ids: bool) -> DataFrame:
    """Full windows of every document, and its remainder, which has ``rest`` set to its ids."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = encoder(path)
        for batch in small_batches(batches):
            found = []
            for doc_id, ids in zip(batch["doc_id"], words.encode(batch["text"]), strict=True):
                ids = np.append(ids, np.uint32(END))
                for start in range(0, len(ids), WINDOW):
                    part = ids[start : start + WINDOW]
                    full = len(part) == WINDOW
                    found.append((
                        doc_id, start, len(part), checksum(part) if full else None, len(ids),
                        part.tobytes() if full and keep_ids else None, None if full else _small(part).tobytes(),
                    ))
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", "rest"]
            yield pd.DataFrame(found, columns=names).astype({"doc_id": "Int64", "ids_crc32": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(rows, f"{PIECE}, ids binary, rest binary")


def _small(ids: np.ndarray) -> np.ndarray:
    """The ids in two bytes each if they fit."""
    return ids.astype("<u2") if not len(ids) or ids.max() < 2**16 else ids


def ids_of(data: bytes, length: int) -> np.ndarray:
    """The ids that ``_small`` stored; their width follows from their number."""
    return np.frombuffer(data, dtype=f"<u{len(data) // length}").astype(np.uint32)


def token_weights(rests: DataFrame) -> tuple[np.ndarray, float]:
    """Inverse document frequency by token id over all remainders, and their mean length.

    A token of one text only leads to no other and weighs nothing.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1, dtype=np.int64)
        for batch in batches:
            for row in zip(batch["rest"], batch["length"], strict=True):
                ids = ids_of(*row)
                if (missing := int(ids.max()) + 1 - len(total)) > 0:
                    total = np.pad(total, (0, missing))
                total[ids] += 1  # once for each different id
        yield pd.DataFrame({"token": np.flatnonzero(total), "texts": total[total > 0]})

    counts = rests.select("rest", "length").mapInPandas(count, "token long, texts long")
    counts = counts.groupBy("token").agg(F.sum("texts")).collect()
    texts, length = rests.agg(F.count("*"), F.avg("length")).first()
    weights = np.zeros(max((token for token, _ in counts), default=0) + 1)
    for token, n in counts:
        weights[token] = np.log1p((texts - n + 0.5) / (n + 0.5)) if n > 1 else 0.0
    return weights, length or 1.0


def term_scores(times: np.ndarray, weights: np.ndarray, relative_length: np.ndarray | float) -> np.ndarray:
    """BM25 score of tokens that a text holds so many times."""
    return weights * times * (K1 + 1) / (times + K1 * (1 - B + B * relative_length))


def best_tokens(tokens: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The best-scoring ones of ascending ``tokens``, best first; of equal ones the lower."""
    if len(tokens) > QUERY_TOKENS:
        kept = scores >= np.partition(scores, -QUERY_TOKENS)[-QUERY_TOKENS]
        tokens, scores = tokens[kept], scores[kept]
    return tokens[np.argsort(-scores, kind="stable")[:QUERY_TOKENS]]


def meeting_places(rests: DataFrame, weights: Broadcast, mean_length: float) -> DataFrame:
    """``piece, place``: the posting list, and the place there, at which each remainder joins the texts close to it.

    A remainder meets its closest text in the postings of its telling tokens,
    and goes where that text in turn meets its own closest one. A remainder
    that meets no other has no row.
    """

    @F.pandas_udf("array<int>")
    def telling(rest: pd.Series, length: pd.Series) -> pd.Series:
        found = []
        for data, size in zip(rest, length, strict=True):
            tokens, times = np.unique(ids_of(data, size), return_counts=True)
            score = term_scores(times, weights.value[tokens], size / mean_length)
            found.append(best_tokens(tokens[score > 0], score[score > 0]).astype(np.int32))
        return pd.Series(found)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            rows = pd.concat([before, batch], ignore_index=True)
            before = rows.iloc[-FOLLOWING:]
            own = np.full((len(rows), QUERY_TOKENS), -1)
            for row, tokens in enumerate(rows["telling"]):
                own[row, : len(tokens)] = tokens
            weight = np.where(own >= 0, weights.value[own], 0.0)
            token, piece = rows["token"].to_numpy(), rows["piece"].to_numpy()
            best, other = np.zeros(len(rows)), np.full(len(rows), -1)
            for step in range(1, min(FOLLOWING, len(rows) - 1) + 1):
                shared = (own[:-step, :, None] == own[step:, None, :]).any(axis=2)
                score = (shared * weight[:-step]).sum(axis=1) * (token[:-step] == token[step:])
                for here, there in ((slice(None, -step), slice(step, None)), (slice(step, None), slice(None, -step))):
                    closer = score > best[here]
                    best[here] = np.where(closer, score, best[here])
                    other[here] = np.where(closer, piece[there], other[here])
            yield rows.assign(score=best, other=other)[best > 0]

    # Dealing out by range reads its input twice.
    tellings = settle(rests.select("piece", telling("rest", "length").alias("telling")))
    postings = tellings.select("piece", "telling", F.explode("telling").alias("token"))
    order = ["token", "telling", "piece"]
    met = postings.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        compare, "piece long, telling array<int>, token int, score double, other long"
    )
    closest = F.max(F.struct("score", "token", "telling", "other")).alias("closest")
    met = settle(met.groupBy("piece").agg(closest).select("piece", "closest.*"))
    places = met.select(F.col("piece").alias("other"), F.struct("token", "telling").alias("place"))
    return met.select("piece", "other").join(places, "other").select("piece", "place")


class Index:
    """BM25 over the remainders of one shard."""

    def __init__(self, texts: list[np.ndarray], weights: np.ndarray, mean_length: float):
        found = [np.unique(ids, return_counts=True) for ids in texts]
        owner = np.repeat(np.arange(len(texts)), [len(tokens) for tokens, _ in found])
        tokens = np.concatenate([tokens for tokens, _ in found])
        times = np.concatenate([times for _, times in found])
        lengths = np.array([len(ids) for ids in texts])[owner]
        score = term_scores(times, weights[tokens], lengths / mean_length)
        self.queries = self._telling(owner, tokens, score, len(texts))
        order = np.argsort(tokens, kind="stable")
        self.owner, self.score = owner[order], score[order]
        self.bounds = np.searchsorted(tokens[order], np.arange(len(weights) + 1))
        self.size = len(texts)

    @staticmethod
    def _telling(owner: np.ndarray, tokens: np.ndarray, score: np.ndarray, size: int) -> list[np.ndarray]:
        """The best-scoring tokens of each text that some other text of the shard has too."""
        shared = np.bincount(tokens)[tokens] > 1
        owner, tokens, score = owner[shared], tokens[shared], score[shared]
        starts = np.searchsorted(owner, np.arange(size + 1))
        return [best_tokens(tokens[a:b], score[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]

    def neighbours(self, text: int, used: np.ndarray) -> np.ndarray:
        """Unused texts that share a telling token with ``text``, best first."""
        spans = [slice(self.bounds[token], self.bounds[token + 1]) for token in self.queries[text]]
        if not spans:
            return np.empty(0, dtype=np.int64)
        owners = np.concatenate([self.owner[span] for span in spans])
        scores = np.bincount(owners, np.concatenate([self.score[span] for span in spans]), self.size)
        scores[used] = 0
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]


def fill_windows(lengths: np.ndarray, index: Index) -> list[list[tuple[int, int, int]]]:
    """Windows as lists of ``(text, start, length)``; all but those at the end are full."""
    used, done = np.zeros(len(lengths), dtype=bool), np.zeros(len(lengths), dtype=np.int64)
    windows: list[list[tuple[int, int, int]]] = []
    window: list[tuple[int, int, int]] = []
    room, following, cut = WINDOW, 0, None

    def take(text: int) -> None:
        nonlocal room, cut
        size = int(min(room, lengths[text] - done[text]))
        window.append((text, int(done[text]), size))
        room -= size
        done[text] += size
        used[text] = True
        cut = text if done[text] < lengths[text] else None

    while True:
        while following < len(lengths) and used[following]:
            following += 1
        if cut is None and following == len(lengths):
            break
        seed = following if cut is None else cut
        take(seed)
        too_long = None
        for text in index.neighbours(seed, used) if room else ():
            if lengths[text] <= room:
                take(text)
            elif too_long is None:
                too_long = text
            if not room:
                break
        if room and too_long is not None:
            take(too_long)
        if not room:
            windows.append(window)
            window, room = [], WINDOW
    return windows + split_end(window)


def split_end(window: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """The last, partly filled window in parts whose sizes are powers of two, as far as those are not too small."""
    parts = []
    left = sum(size for _, _, size in window)
    while window:
        room = 1 << (left.bit_length() - 1)
        if room < SMALLEST_WINDOW:
            return [*parts, window]
        part: list[tuple[int, int, int]] = []
        left -= room
        while room:
            text, start, size = window.pop(0)
            taken = min(size, room)
            part.append((text, start, taken))
            room -= taken
            if taken < size:
                window.insert(0, (text, start + taken, size - taken))
        parts.append(part)
    return parts


def pack_documents(docs: DataFrame, path: str, keep_ids: bool = True) -> DataFrame:
    """The pieces of all ``docs`` (``doc_id``, ``text``) with their places in the training sequences.

    ``path`` is a tokenizer file that all executors can read. A piece is
    ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` and,
    with ``keep_ids``, its token ids as little-endian 32-bit numbers in
    ``ids``. Sequences hold 2048 ids or, at the end of a shard, a power of two;
    one short sequence per shard may need padding. A NULL or empty text is
    just its end mark. Repeated rows are packed like any other; other columns
    are ignored; an empty table gives no rows.
    """
    limit_batches(docs.sparkSession)
    cut = settle(cut_windows(docs, path, keep_ids).withColumn("piece", F.monotonically_increasing_id()))
    rests = cut.where("rest is not null")
    weights, mean_length = token_weights(rests)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = pd.concat(batches, ignore_index=True) if (batches := list(batches)) else []
        if not len(shard):
            return
        texts = [ids_of(*row) for row in zip(shard["rest"], shard["length"], strict=True)]
        windows = fill_windows(shard["length"].to_numpy(), Index(texts, shared.value, mean_length))
        first = TaskContext.get().partitionId() << 33
        found = []
        for number, window in enumerate(windows):
            offset = 0
            for text, start, size in window:
                ids = texts[text][start : start + size]
                data = ids.astype("<u4").tobytes() if keep_ids else None
                found.append((text, start, size, checksum(ids), 2 * (first + number) + 1, offset, data))
                offset += size
        pieces = pd.DataFrame(
            found, columns=["text", "begin", "length", "ids_crc32", "sequence_id", "offset", "ids"]
        )
        own = shard[["doc_id", "start", "doc_tokens"]].iloc[pieces["text"]].reset_index(drop=True)
        own["start"] += pieces["begin"]
        yield pd.concat([own, pieces[["length", "ids_crc32", "sequence_id", "offset", "ids"]]], axis=1)

    shards = max(1, -(-(rests.agg(F.sum("length")).first()[0] or 0) // SHARD_TOKENS))
    if shards > 1:
        places = settle(meeting_places(rests, shared, mean_length))
        placed = rests.join(places, "piece", "left").repartitionByRange(shards, "place", "piece")
    else:
        placed = rests.repartitionByRange(1, "piece")
    packed = placed.select("doc_id", "start", "length", "doc_tokens", "rest").mapInPandas(
        pack,
        "doc_id long, start long, doc_tokens long, length long, ids_crc32 long, sequence_id long, offset long, ids binary",
    )
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    full = cut.where("rest is null").withColumns({
        "sequence_id": 2 * F.monotonically_increasing_id(), "offset": F.lit(0).cast("long"),
    })
    both = full.select(columns).unionAll(packed.select(columns))
    return both if keep_ids else both.drop("ids")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The places of all pieces of all documents in the training sequences."""
    return pack_documents(documents(spark, folder), tokenizer_path(), keep_ids=False)


def pack_for_training(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents as pieces of training sequences, with their token ids."""
    return pack_documents(docs, tokenizer_path())
