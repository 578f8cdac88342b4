"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighted by how often it occurs. For every
place of the fingerprint each word draws gamma and uniform variates that
depend on the word and the place alone, which with the word's weight give it a
rank; the word with the smallest rank is sampled, together with the weight
step it fell into. Two texts sample the same at a place with a probability
equal to their generalised Jaccard similarity: the sum of the smaller weights
over the sum of the larger ones. The share of equal places estimates it.

Everything is a column expression; the smallest ranks are found by a hash
aggregation inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilens.llm.tables import WORD, documents, settle

PLACES = 32
#: Bits of a packed rank that name the sampled word and its weight step.
NAME_BITS = 23
#: Ranges of keys in which the order of documents is found.
KEY_RANGES = 256
#: Rows of the order up to which it is broadcast.
BROADCAST_ROWS = 1_000_000
_UNIFORM_BITS = 21


def weighted_words(texts: DataFrame, text: str, terms: str) -> DataFrame:
    """``texts`` with an array column ``terms`` of ``(word, times)``, the words as hashes."""
    words = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda word: F.xxhash64(word))
    hashes, firsts = f"{terms}_hashes", f"{terms}_firsts"
    places = F.transform(hashes, lambda word, at: F.struct(word.alias("word"), at.alias("at")))
    is_first = lambda place: (place["at"] == 0) | (F.get(hashes, place["at"] - 1) != place["word"])
    following = lambda i: F.coalesce(F.get(firsts, i + 1)["at"], F.size(hashes))
    counted = F.transform(
        firsts, lambda place, i: F.struct(place["word"].alias("word"), (following(i) - place["at"]).alias("times"))
    )
    texts = texts.withColumn(hashes, F.sort_array(words)).withColumn(firsts, F.filter(places, is_first))
    return texts.withColumn(terms, counted).drop(hashes, firsts)


def sampled_rank(word: Column, times: Column, place: int) -> Column:
    """The word's rank at a place, packed above the name of what it samples."""

    def uniform(source: Column, number: int) -> Column:
        bits = F.shiftrightunsigned(source, number * _UNIFORM_BITS).bitwiseAND(F.lit(2**_UNIFORM_BITS - 1))
        return (bits + 0.5) / 2.0**_UNIFORM_BITS

    first, second = F.xxhash64(F.lit(place), word), F.xxhash64(F.lit(-1 - place), word)
    rate = -F.ln(uniform(first, 0) * uniform(first, 1))
    level = -F.ln(uniform(second, 0) * uniform(second, 1))
    shift = uniform(first, 2)
    step = F.floor(F.ln(times) / rate + shift)
    rank = F.ln(level) - rate * (step - shift + 1)
    name = F.xxhash64(word, step).bitwiseAND(F.lit(2**NAME_BITS - 1))
    return F.shiftleft(((rank + 64) * 2.0**33).cast("long"), NAME_BITS).bitwiseOR(name)


def samples(terms: DataFrame, keys: list[str], places: int = PLACES) -> DataFrame:
    """One row per ``keys`` with ``samples``, an array of ``places`` numbers; NULL without words.

    ``terms`` has the keys and a column ``term`` of ``(word, times)``.
    """
    word, times = F.col("term.word"), F.col("term.times")
    least = terms.groupBy(*keys).agg(*(F.min(sampled_rank(word, times, i)).alias(f"s{i}") for i in range(places)))
    names = F.array(*(F.col(f"s{i}").bitwiseAND(F.lit(2**NAME_BITS - 1)).cast("int") for i in range(places)))
    return least.select(*keys, F.when(F.col("s0").isNotNull(), names).alias("samples"))


def fingerprint(docs: DataFrame, places: int = PLACES) -> DataFrame:
    """``doc_id, samples`` for ``docs`` (``doc_id``, ``text``); a text without words has NULL samples."""
    counted = weighted_words(docs.select("doc_id", "text"), "text", "terms")
    return samples(counted.select("doc_id", F.explode_outer("terms").alias("term")), ["doc_id"], places)


def likeness(first: Column, second: Column) -> Column:
    """Share of equal samples; two texts without words are alike."""
    equal = F.filter(F.zip_with(first, second, lambda a, b: a == b), lambda same: same)
    return F.when(first.isNull() & second.isNull(), 1.0).when(
        first.isNull() | second.isNull(), 0.0
    ).otherwise(F.size(equal) / F.size(first))


def hexadecimal(found: Column) -> Column:
    """Samples as text, six digits each; empty without words."""
    return F.coalesce(F.array_join(F.transform(found, lambda s: F.lpad(F.hex(s), 6, "0")), ""), F.lit(""))


def following_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_chars, next_id``: the next larger key, after the last one the first.

    Keys are compared inside ranges; only the bounds and first keys of the
    ranges, a fixed number, reach the driver.
    """
    rows = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"))
    cuts = [i / KEY_RANGES for i in range(1, KEY_RANGES)]
    bounds = sorted(set(docs.agg(F.percentile_approx("doc_id", cuts)).first()[0] or []))
    passed = F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound <= F.col("doc_id")) if bounds else F.array()
    rows = settle(rows.withColumn("range", F.size(passed)))
    firsts = sorted(rows.groupBy("range").agg(F.min("doc_id")).collect())
    after = {here[0]: there[1] for here, there in zip(firsts, firsts[1:] + firsts[:1], strict=True)}
    over = F.create_map(*(F.lit(x) for pair in after.items() for x in pair)) if after else F.create_map()
    following = F.lead("doc_id").over(Window.partitionBy("range").orderBy("doc_id"))
    if not after:
        return rows.select("doc_id", "n_chars", F.col("doc_id").alias("next_id"))
    return rows.select("doc_id", "n_chars", F.coalesce(following, F.element_at(over, F.col("range"))).alias("next_id"))


def with_edited_texts(docs: DataFrame, order: DataFrame) -> DataFrame:
    """``doc_id, n_chars, next_id, text, edited``: the last quarter replaced by the start of the next document."""
    order = settle(order)
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    wanted = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("for_id"), quarter.alias("quarter"))
    few = order.count() <= BROADCAST_ROWS
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    heads = texts.join(F.broadcast(wanted) if few else wanted, "doc_id").select(
        F.col("for_id").alias("doc_id"), F.substring("text", F.lit(1), F.col("quarter")).alias("head")
    )
    both = texts.join(heads, "doc_id").join(F.broadcast(order) if few else order, "doc_id")
    kept = F.substring("text", F.lit(1), (F.col("n_chars") - quarter).cast("int"))
    return both.select("doc_id", "n_chars", "next_id", "text", F.concat(kept, "head").alias("edited"))


def run_compare_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with how alike they and the next document's are."""
    docs = documents(spark, folder)
    texts = with_edited_texts(docs, following_documents(docs))
    texts = texts.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
    counted = weighted_words(weighted_words(texts, "text", "own_terms"), "edited", "new_terms")
    keys = ["doc_id", "n_chars", "next_id", "edited_sha256", "is_edited"]
    sides = F.array(
        F.struct(F.lit(False).alias("is_edited"), F.col("own_terms").alias("terms")),
        F.struct(F.lit(True).alias("is_edited"), F.col("new_terms").alias("terms")),
    )
    sides = counted.select(*keys[:-1], F.explode(sides).alias("side"))
    found = settle(samples(
        sides.select(*keys[:-1], "side.is_edited", F.explode_outer("side.terms").alias("term")), keys
    ))
    own, edited = found.where("not is_edited"), found.where("is_edited")
    edited = edited.select("doc_id", F.col("samples").alias("edited_samples"))
    others = own.select(F.col("doc_id").alias("next_id"), F.col("samples").alias("next_samples"))
    return own.join(edited, "doc_id").join(others, "next_id").select(
        "doc_id", "n_chars", "edited_sha256",
        hexadecimal(F.col("samples")).alias("fingerprint"),
        hexadecimal(F.col("edited_samples")).alias("edited_fingerprint"),
        likeness(F.col("samples"), F.col("edited_samples")).alias("near_edited"),
        likeness(F.col("samples"), F.col("next_samples")).alias("near_next"),
    )
