"""Connected components of a link table, found by alternating stars.

Each round hangs the larger neighbours of a node on its smallest one, then
does the same from the other side, until every component is a star around its
smallest member. All rounds are joins of link tables; nothing is collected.

The rounds are many and their tables soon small, so a step has no more tasks
than its links need, whatever the number of shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from taxilens.llm.tables import settle, tasks_for


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _each(rows: DataFrame, *links: tuple[str, str]) -> DataFrame:
    """Several links ``(a, b)`` from each row, in one pass over the rows."""
    ends = F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in links))
    return rows.select(F.inline(ends))


def _state(links: DataFrame) -> Row:
    """The number of links and a checksum of them all."""
    return links.agg(F.count("*").alias("links"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()


def components(links: DataFrame, with_smallest: bool = False) -> DataFrame:
    """``node, component`` for every node of ``links``; the smallest of each component only on request.

    ``links`` has two columns of equal type, the ends of each link. Loops,
    repeated links and links with a NULL end are ignored.
    """
    first, second = links.columns
    links = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    links = settle(links.where("a > b").distinct())
    before, state = None, _state(links)
    while state != before:
        tasks = tasks_for(links.sparkSession, state["links"])
        both = _each(links.coalesce(tasks), ("a", "b"), ("b", "a"))
        large = both.join(_smallest(both), "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")
        ).coalesce(tasks).distinct().coalesce(tasks)
        small = _each(large.join(_smallest(large), "a"), ("a", "least"), ("b", "least"))
        links = settle(small.where("a > b").coalesce(tasks).distinct().coalesce(tasks))
        before, state = state, _state(links)
    if with_smallest:
        links = _each(links, ("a", "b"), ("b", "b")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
