"""Sources mixed to target weights by weighted fair queueing.

The documents of each source are shuffled by a hash of their key and queue
up. A document finishes at a virtual time: the words of its source up to and
including it, divided by the source's target. Serving all queues in the order
of these times gives every source its share at any moment. The targets add up
to the total budget, so the budget is used up at virtual time 1, where the
mix is cut; the document under the cut gives only the words before it.

A source that is smaller than its target is read again from the start, up to
a limit of repeats. Running word counts are taken inside hash ranges of each
source and shifted by the totals of the ranges before, so a source with a
large part of all documents is spread over many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from taxilens.llm.tables import WORD, documents, settle, word_count

WEIGHTS = (5, 2, 1)
SHARE = 1.5
REPEATS = 2
#: Hash ranges per source: 2 ** RANGE_BITS.
RANGE_BITS = 10
#: Rows of the per-source table up to which it is broadcast.
BROADCAST_SOURCES = 100_000


def targets(sizes: Sequence[int], weights: Sequence[float], budget: float, repeats: int) -> list[float]:
    """Words to take of each source: ``budget`` shared by weight, none above ``repeats`` times its size.

    What a full source cannot take is shared again by weight among the others.
    """
    result = [0.0] * len(sizes)
    open_sources, left = [i for i, size in enumerate(sizes) if size > 0], budget
    while open_sources:
        unit = left / sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if unit * weights[i] >= repeats * sizes[i]]
        if not full:
            for i in open_sources:
                result[i] = unit * weights[i]
            break
        for i in full:
            result[i] = float(repeats * sizes[i])
            left -= result[i]
        open_sources = [i for i in open_sources if i not in set(full)]
    return result


def schedule(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, taken, turns``.

    ``weights`` repeat over the sources in code point order, NULL last.
    ``turns`` lists the reads of the document that reach the mix as
    ``(turn, words, finish)``, ``taken`` adds up their words. Empty and NULL
    texts have size 0 and are never taken. Repeated rows queue one behind the
    other. ``carried`` names columns of ``docs`` to keep. Only one row per source reaches the driver.
    """
    spark = docs.sparkSession
    queue = F.xxhash64(F.lit("mix"), F.col("doc_id"))
    rows = settle(
        docs.select(
            *carried, "doc_id", "source", word_count(F.col("text")).alias("size"), queue.alias("queue"),
            F.shiftright(queue, 64 - RANGE_BITS).cast("int").alias("hash_range"),
            F.concat(F.lit("="), "source").alias("named"),
        ).fillna("", ["named"])
    )
    ranges = rows.groupBy("named", "hash_range").agg(F.sum("size").alias("range_size"))
    before = Window.partitionBy("named").orderBy("hash_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
    totals = rows.groupBy("named").agg(F.sum("size").alias("size")).collect()
    totals = sorted(((r["named"], r["size"]) for r in totals), key=lambda r: (r[0] == "", r[0]))
    sizes = [size for _, size in totals]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), repeats)
    sources = spark.createDataFrame(
        [(named, size, target) for (named, size), target in zip(totals, wanted, strict=True)],
        "named string, source_size long, target double",
    )
    if len(totals) <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)
    ahead = (
        Window.partitionBy("named", "hash_range").orderBy("queue", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.col("range_start") + F.coalesce(F.sum("size").over(ahead), F.lit(0))
    rows = rows.join(ranges.drop("range_size"), ["named", "hash_range"]).withColumn("start", start)
    rows = rows.join(sources, "named")

    def turn(number):
        begin = F.col("start") + number * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.floor("target") - begin))
        return F.struct(
            number.alias("turn"), words.cast("long").alias("words"),
            ((begin + F.col("size")) / F.col("target")).alias("finish"),
        )

    turns = F.filter(F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), turn), lambda t: t["words"] > 0)
    rows = rows.withColumn("turns", F.when(F.col("target") > 0, turns).otherwise(F.slice(turns, 1, 0)))
    taken = F.aggregate("turns", F.lit(0).cast("long"), lambda total, t: total + t["words"])
    return rows.select(*carried, "doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "turns", "queue")


@F.pandas_udf(StringType())
def first_words(text: pd.Series, words: pd.Series) -> pd.Series:
    """The text up to the end of its n-th word."""
    word = re.compile(WORD)

    def cut(value: str, count: int) -> str:
        end = 0
        for _, match in zip(range(count), word.finditer(value), strict=False):
            end = match.end()
        return value[:end]

    return pd.Series([cut(value, count) for value, count in zip(text, words, strict=True)], dtype=object)


def mix_documents(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS
) -> DataFrame:
    """The mixed documents in the order of their virtual finish times, with the columns of ``docs``.

    A document that is read twice is there twice; the document under the cut
    is shortened, with ``n_chars`` set to its new length where there is such
    a column. Rows are told apart by ``doc_id``, which may be NULL, source and
    text together; equal rows are each kept as often as the one taken most.
    """
    key = F.xxhash64("doc_id", "source", "text")
    plan = schedule(docs.withColumn("mix_key", key), weights, share, repeats, carried=["mix_key"])
    plan = plan.groupBy("mix_key").agg(F.max_by("turns", "taken").alias("turns"))
    plan = plan.select("mix_key", F.explode("turns").alias("mix_turn"))
    own = F.struct(*docs.columns).alias("mix_row")
    mixed = docs.select(key.alias("mix_key"), own).join(plan, "mix_key")
    mixed = mixed.withColumn("mix_whole", F.col("mix_turn.words") >= word_count(F.col("mix_row.text")))
    short = first_words(F.col("mix_row.text"), F.col("mix_turn.words"))
    both = mixed.where("mix_whole").select("mix_row", "mix_turn", F.col("mix_row.text").alias("mix_text")).unionAll(
        mixed.where("not mix_whole").select("mix_row", "mix_turn", short.alias("mix_text"))
    )
    columns = {name: F.col("mix_row")[name] for name in docs.columns} | {"text": F.col("mix_text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("mix_text").cast(docs.schema["n_chars"].dataType)
    return both.sort("mix_turn.finish", "mix_row.doc_id").select(*(c.alias(name) for name, c in columns.items()))


def run_mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    return schedule(documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken")


def mix_for_training(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix of all documents, in its order and with their columns; repeated reads are repeated rows."""
    return mix_documents(docs)
