"""Language identification by the nearest of several centroids per language.

A text becomes a vector of letter n-gram counts (one to three letters, hashed
into a fixed number of dimensions), damped by a logarithm, weighted by inverse
document frequency and scaled to length 1. Each language is described by a few
centroids of its training texts, found by spherical k-means. A text gets the
language of the centroid with the highest cosine. A text that lies further
from every centroid than nearly all training texts of its size do is rejected
as belonging to no learned language.

Document frequencies are counted over all training texts. The centroids are
fitted on at most ``SAMPLE`` texts per language, chosen by a hash of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.clustering import spherical_kmeans
from taxilens.llm.tables import documents, limit_batches

DIMENSIONS = 4096
CENTROIDS = 4
#: Training texts per language that the centroids are fitted on, at most about this many.
SAMPLE = 1500
#: A text is rejected below this part of the cosine that training texts of its size reach.
REJECT_BELOW = 0.4
#: Texts of at most about 20 letters say too little to be rejected; their size classes have no floor.
UNJUDGED_CLASSES = 2
#: Texts whose vectors are in memory at a time.
PREDICTED = 256
UNDETERMINED = "und"

_NO_LETTERS = re.compile(r"[\W\d_]+")
_FACTORS = np.array([2654435761, 2246822519, 3266489917], dtype=np.uint32)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of the letter n-grams of a text; None without any letter."""
    if not text:
        return None
    clean = _NO_LETTERS.sub(" ", text.lower())
    if not any(map(str.isalpha, clean)):
        return None
    codes = np.frombuffer(f" {clean.strip()} ".encode("utf-32-le"), dtype=np.uint32)
    one = codes * _FACTORS[0]
    two = one[:-1] ^ (codes[1:] * _FACTORS[1] + np.uint32(1))
    three = two[:-1] ^ (codes[2:] * _FACTORS[2] + np.uint32(2))
    shift = np.uint32(32 - int(DIMENSIONS).bit_length() + 1)
    grams = [((gram * _FACTORS[0]) >> shift) for gram in (one, two, three)]
    return np.bincount(np.concatenate(grams), minlength=DIMENSIONS).astype(np.uint32)


def unit_vectors(counts: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    """Rows of damped, weighted counts scaled to length 1."""
    rows = np.array(counts, dtype=np.float32)
    np.log1p(rows, out=rows)
    rows *= idf
    rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
    return rows


def size_class(grams: np.ndarray | float) -> np.ndarray:
    """Texts of up to 32, 64, 128, ... n-grams are judged among their like."""
    return np.clip(np.ceil(np.log2(np.maximum(grams, 1))), 5, 14).astype(int) - 5


@dataclass
class LanguageModel:
    idf: np.ndarray
    languages: np.ndarray
    centroids: np.ndarray
    #: Lowest accepted cosine by size class.
    floors: np.ndarray

    def predict(self, texts: Iterable[str | None]) -> tuple[list[str], list[float], list[bool]]:
        """Language, cosine and acceptance of each text; ``und`` without letters or a learned language."""
        found: list[tuple[str, float, bool]] = []
        texts = iter(texts)
        while part := list(islice(texts, PREDICTED)):
            found += self._predict([ngram_counts(text) for text in part])
        languages, scores, accepted = zip(*found, strict=True) if found else ((), (), ())
        return list(languages), list(scores), list(accepted)

    def _predict(self, counts: list[np.ndarray | None]) -> list[tuple[str, float, bool]]:
        found = [(UNDETERMINED, 0.0, False)] * len(counts)
        rows = [i for i, c in enumerate(counts) if c is not None and len(self.languages)]
        if rows:
            cosines = unit_vectors([counts[i] for i in rows], self.idf) @ self.centroids.T
            best = np.argmax(cosines, axis=1)
            floors = self.floors[size_class(np.array([counts[i].sum() for i in rows]))]
            for i, b, row, floor in zip(rows, best, cosines, floors, strict=True):
                score = float(np.clip(row[b], 0.0, 1.0))
                found[i] = (str(self.languages[b]), score, bool(score >= floor))
        return found


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each dimension occurs, and the number of texts with letters."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(DIMENSIONS + 1, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                grams = ngram_counts(text)
                if grams is not None:
                    total[:-1] += grams > 0
                    total[-1] += 1
        yield pd.DataFrame({"dimension": np.flatnonzero(total), "texts": total[total > 0]})

    frequencies = np.zeros(DIMENSIONS + 1)
    counted = texts.select("text").mapInPandas(count, "dimension long, texts long")
    for dimension, found in counted.groupBy("dimension").agg(F.sum("texts")).collect():
        frequencies[dimension] = found
    return frequencies[:-1], int(frequencies[-1])


def fit_language_model(labelled: DataFrame, sample: int = SAMPLE, centroids: int = CENTROIDS) -> LanguageModel:
    """A model of the languages in ``labelled`` (``text``, ``lang``).

    Rows without a text or a language teach nothing. An empty table gives a
    model that answers ``und``. The driver receives one frequency per
    dimension and ``centroids`` vectors per language.
    """
    limit_batches(labelled.sparkSession)
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    frequencies, texts = document_frequencies(labelled)
    idf = (np.log((1 + texts) / (1 + frequencies)) + 1).astype(np.float32)
    sizes = {lang: rows for lang, rows in labelled.groupBy("lang").count().collect()}

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        counts = [c for c in map(ngram_counts, group["text"]) if c is not None]
        if not counts:
            return pd.DataFrame([], columns=["lang", "centroids", "cosines", "sizes"], dtype=object)
        rows = unit_vectors(counts, idf)
        found = spherical_kmeans(rows, centroids)
        return pd.DataFrame({
            "lang": [group["lang"].iloc[0]],
            "centroids": [found.astype(np.float32).tobytes()],
            "cosines": [(rows @ found.T).max(axis=1).astype(np.float32).tobytes()],
            "sizes": [size_class(np.array([c.sum() for c in counts])).astype(np.int32).tobytes()],
        })

    share = F.lit(1.0)
    for lang, rows in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, sample / rows)).otherwise(share)
    picked = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).distinct()
    fitted = picked.groupBy("lang").applyInPandas(fit, "lang string, centroids binary, cosines binary, sizes binary")
    fitted = sorted(fitted.collect(), key=lambda r: r["lang"])
    if not fitted:
        return LanguageModel(idf, np.array([]), np.zeros((0, DIMENSIONS), np.float32), np.zeros(10))
    vectors = [np.frombuffer(r["centroids"], np.float32).reshape(-1, DIMENSIONS) for r in fitted]
    cosines = np.concatenate([np.frombuffer(r["cosines"], np.float32) for r in fitted])
    classes = np.concatenate([np.frombuffer(r["sizes"], np.int32) for r in fitted])
    usual = [0.0] * UNJUDGED_CLASSES
    for c in range(UNJUDGED_CLASSES, 10):  # a class without training texts is judged like the smaller one
        usual.append(np.quantile(cosines[classes == c], 0.05) if (classes == c).any() else usual[-1])
    return LanguageModel(
        idf,
        np.repeat([r["lang"] for r in fitted], [len(v) for v in vectors]),
        np.concatenate(vectors),
        REJECT_BELOW * np.array(usual),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine, 0 to 1) and ``accepted``; only ``text`` is read for them.

    A text that is NULL or has no letter is ``und``, with score 0, and not
    accepted. Columns of ``docs`` with these three names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(text: pd.Series) -> pd.DataFrame:
        languages, scores, accepted = shared.value.predict(text)
        names = pd.Series(languages, dtype=object)
        return pd.DataFrame({"lang_pred": names, "score": scores, "accepted": accepted})

    guessed = docs.withColumn("lang_guess", predict("text"))
    names = ["lang_pred", "score", "accepted"]
    return guessed.withColumns({name: guessed["lang_guess"][name] for name in names}).drop("lang_guess")


def run_identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the three quarters that are not held out."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_language_model(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a learned language; those that the classifier rejects are dropped."""
    model = fit_language_model(docs)
    return identify_languages(docs.select(F.struct(*docs.columns).alias("row"), "text"), model).where(
        "accepted"
    ).select("row.*")
