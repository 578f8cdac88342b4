"""Log probabilities of texts under a word-pair model with modified Kneser-Ney smoothing.

The probability of a word after another one mixes two levels:

* how often the pair occurs in the training texts, less a discount that
  depends on whether it occurs once, twice or more often;
* the mass that the discounts of all pairs with the same first word leave is
  given to words by the number of different words that they follow, smoothed
  in the same way with an equal share for every known word and one unknown one.

So the probabilities of all words after any word add up to 1. Words are
compared in lower case (A-Z), and every text ends with an end mark.

Words, word pairs and followers are counted in Spark and stored as sorted
arrays of hashes (``count_table``), which the workers map into memory to score
texts. Every training text counts; the tables grow with them. Pairs of words
are one 64-bit number, which has room for four billion different words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.count_table import CountTable, count_keys
from taxilens.llm.tables import documents
from taxilens.llm.words import mix, text_batches, unmix, word_hashes
from taxilens.session import scratch_path

#: Bytes of training text per part of a count table, about.
PART_BYTES = 1 << 25
#: Bytes of text that a task works on at a time, about.
BATCH_BYTES = 1 << 21
MOST_WORDS = 2**32 - 2

_END = np.uint64(0xE4D0F7E27A11C0DE)


def tokens(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts with an end mark after each text, and the number of tokens of each."""
    hashes, counts = word_hashes(texts, lower=True)
    return np.insert(hashes, np.cumsum(counts), _END), counts + 1


def discounts(classes: tuple[int, ...]) -> np.ndarray:
    """What is taken off a count of 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4.

    Where a class is empty, as in very small tables, half of the count is taken off.
    """
    if not all(classes):
        return np.array([0.0, 0.5, 1.0, 1.5])
    n1, n2, n3, n4 = classes
    share = n1 / (n1 + 2 * n2)
    found = [1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3]
    return np.array([0.0, *(min(max(d, 0.0), k) for k, d in enumerate(found, start=1))])


@dataclass(frozen=True)
class LanguageModel:
    """Counts of words, of pairs, and of the different neighbours of each word; ``texts`` is the number of texts."""

    words: CountTable
    pairs: CountTable
    neighbours: CountTable
    texts: int

    def pair_keys(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Keys of each word with the one before it; the first of a text follows the start mark."""
        before = np.concatenate(([0], ids[:-1]))
        before[np.cumsum(sizes) - sizes] = self.words.keys
        return mix(before.astype(np.uint64) * np.uint64(self.words.keys + 1) + ids.astype(np.uint64))

    def follower_probability(self, ids: np.ndarray) -> np.ndarray:
        """Probability of words by the number of different words they follow; -1 is an unknown word."""
        known, unseen = self.words.keys, 1 / (self.words.keys + 1)
        if not self.pairs.keys:
            return np.full(len(ids), unseen)
        off = discounts(self.neighbours.classes)
        n1, n2 = self.neighbours.classes[:2]
        left = (off[1] * n1 + off[2] * n2 + off[3] * (known - n1 - n2)) / self.pairs.keys
        _, follows = self.neighbours.find(_neighbour_key(ids, 0))
        follows = np.where(ids < 0, 0, follows)
        return (follows - off[np.minimum(follows, 3).astype(int)]) / self.pairs.keys + left * unseen

    def score(self, texts: pd.Series) -> pd.DataFrame:
        """``n_tokens, n_known, base_score, score`` of each text."""
        hashes, sizes = tokens(texts)
        words, place = np.unique(hashes, return_inverse=True)
        ids, counts = self.words.find(words)
        lower = self.follower_probability(ids)
        off = discounts(self.pairs.classes)
        # As a first word: how often it occurs, and the share that discounts leave. The start mark comes last.
        first = np.append(ids, self.words.keys)
        occurs = np.append(counts, self.texts).astype(float)
        left = sum(off[k] * self.neighbours.find(_neighbour_key(first, k))[1].astype(float) for k in (1, 2, 3))
        seen = (first >= 0) & (occurs > 0)
        occurs = np.where(seen, occurs, 1.0)
        left = np.where(seen, left / occurs, 1.0)

        starts = np.cumsum(sizes) - sizes
        before = np.concatenate(([0], place[:-1]))
        before[starts] = len(words)
        _, together = self.pairs.find(self.pair_keys(ids[place], sizes))
        together = np.where((ids[place] >= 0) & (first[before] >= 0), together, 0).astype(float)
        chance = (together - off[np.minimum(together, 3).astype(int)]) / occurs[before] + left[before] * lower[place]
        base = np.log10((counts + 1.0) / (self.words.total + self.words.keys + 1))
        return pd.DataFrame({
            "n_tokens": sizes,
            "n_known": np.add.reduceat((counts > 0)[place].astype(np.int64), starts),
            "base_score": np.add.reduceat(base[place], starts),
            "score": np.add.reduceat(np.log10(chance), starts),
        })


def _neighbour_key(ids: np.ndarray, kind: int) -> np.ndarray:
    """Key for the words that stand before a word (kind 0), or after it in pairs seen once, twice or more often."""
    return mix(ids.astype(np.uint64) * np.uint64(4) + np.uint64(kind))


def train(texts: DataFrame) -> LanguageModel:
    """A model of all rows of ``texts`` (``text``); a NULL text counts as empty."""
    spark = texts.sparkSession
    folder = scratch_path(spark, "language_model")
    texts = texts.select(F.col("text").cast("binary").alias("text"))
    rows, size = texts.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text") + 1), F.lit(0))).first()
    bits = int(size // PART_BYTES).bit_length()

    def all_words(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
        return (tokens(batch["text"])[0] for batch in text_batches(batches, BATCH_BYTES))

    words = count_keys(texts, all_words, bits, f"{folder}/words")
    if words.keys > MOST_WORDS:
        raise ValueError(f"{words.keys} different words; a pair of words has room for {MOST_WORDS}")
    start = LanguageModel(words, words, words, rows)

    def all_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
        for batch in text_batches(batches, BATCH_BYTES):
            hashes, sizes = tokens(batch["text"])
            known, place = np.unique(hashes, return_inverse=True)
            yield start.pair_keys(words.find(known)[0][place], sizes)

    pairs = count_keys(texts, all_pairs, bits, f"{folder}/pairs", "<f4")

    def all_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
        for batch in batches:
            for path, keys in zip(batch["path"], batch["keys"], strict=True):
                stored, counts = pairs.read_part(path, keys)
                before, after = np.divmod(unmix(stored), np.uint64(words.keys + 1))
                yield _neighbour_key(after, 0)
                yield mix(before * np.uint64(4) + np.minimum(counts, 3).astype(np.uint64))

    neighbours = count_keys(
        pairs.each_part(spark), all_neighbours, bits, f"{folder}/neighbours", "<u8",
        judged=lambda keys: unmix(keys) % np.uint64(4) == 0,
    )
    return LanguageModel(words, pairs, neighbours, rows)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score, perplexity`` for every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the log10 probability of the whole text, ``base_score`` that
    under word counts with one added to each, ``n_known`` the tokens that occur
    in the training texts. A NULL text counts as empty and has its end mark
    only. Rows with NULL or repeated ids are scored like any other, columns
    beside the two are ignored, and an empty table gives no rows.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_batches(batches, BATCH_BYTES):
            yield model.score(batch["text"]).assign(doc_id=batch["doc_id"].to_numpy())[names]

    names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    scored = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        rows, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def run_score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored by a model of six in seven of them, chosen by a hash of their ids."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = train(docs.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.words.total).cast("long").alias("train_tokens"), "base_score", "score",
    )
