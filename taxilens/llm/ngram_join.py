"""Near-duplicate documents by an exact n-gram Jaccard join over prefix trees.

A document's set holds its distinct five-word shingles. Two documents link if
their sets reach a Jaccard similarity of 0.8. The join works in four steps:

1. *Global order.* Shingles are ordered by how many documents hold them, rare
   ones first. Sets that are similar enough must share one of their first few
   shingles in that order, so a document whose first shingles are all its own
   is finished: it has no partner. Passages that many documents share come
   last in the order and make no candidates.
2. *Clusters.* Documents that share a first shingle, directly or through
   others, form a cluster. Similar documents are always in the same one.
3. *Prefix trees.* The sets of a cluster are stored in a trie. A search
   counts the overlap of a common path once and leaves a path as soon as its
   remaining length cannot reach the threshold.
4. *Pivots.* Some members of each cluster are searched against all of it, and
   a search passes over texts that are connected already. So each text gets
   one link rather than one to every copy of it, and most clusters are done.
   Members that no pivot is similar to give the next pivots.
5. *Between groups.* What is left are links between texts of two groups
   around different pivots. The distance of the pivots and the extent of the
   groups rule out most pairs of groups (Jaccard distances obey the triangle
   inequality); only texts near enough to the other pivot are compared.

Long documents are ordered by a hash sample of their shingles, so each one
sends a bounded number of rows. The prefixes of samples are longer by seven
standard deviations of what the sample may miss; the chance to lose a pair
that just reaches the threshold, one text holding the other, is below one in a
hundred million. Shingles and
texts are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilens.llm.components import components
from taxilens.llm.tables import documents, limit_batches, settle, small_batches, tasks_for
from taxilens.operators.lookup import bounded_broadcast

SHINGLE_WORDS = 5
#: Similarity in hundredths.
THRESHOLD = 80
#: A sample holds this many to twice as many shingles; smaller sets are used whole.
SAMPLE = 64
DEVIATIONS = 7.0
#: Sets that one trie stores and queries that search it, about.
TRIE_SETS, QUERY_SETS = 1000, 250
#: Pivots of a cluster in the first round, and how many times as many each further round takes.
PIVOTS, MORE_PIVOTS = 200, 4
#: Candidate ids up to which they are broadcast to the document scan.
BROADCAST_IDS = 1_000_000
#: Texts with their full sets that one task reads, if they are more than one for each core.
SETS_PER_TASK = 10_000

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_TIER_BITS = np.uint64(31)


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles; of a shorter text, one hash of all its words."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in words], dtype=np.uint64)
    width = min(SHINGLE_WORDS, len(words))
    mixed = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for place in range(width):
        mixed = (mixed ^ hashes[place : len(words) - width + 1 + place]) * _PRIME
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def sample_tiers(size: int) -> list[int]:
    """Sampling tiers in which a set of this size may meet a partner; tier t keeps one shingle in 2 ** t."""
    tier = lambda n: max(0, int(n // SAMPLE).bit_length() - 1)
    return sorted({tier(size), tier(-(-size * THRESHOLD // 100))})


def prefix_length(size: int, sampled: int, tier: int) -> int:
    """How many of the first shingles must hold a common one with any similar set."""
    missing = (100 - THRESHOLD) / 100
    if tier == 0:
        return size * (100 - THRESHOLD) // 100 + 1
    return int(sampled * missing + DEVIATIONS * np.sqrt(sampled * missing * (1 - missing))) + 1


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, ref`` and the ``views`` in which a document looks for partners.

    ``ref`` is equal for equal word sequences and NULL without words. A view
    is ``(tier, sampled, prefix, keys)``.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            sizes, refs, views = [], [], []
            for text in batch["text"]:
                grams = shingle_set(text)
                sizes.append(len(grams))
                refs.append(xxhash.xxh3_64_intdigest(b" ".join((text or b"").lower().split())) - 2**63)
                views.append([])
                for tier in sample_tiers(len(grams)) if len(grams) else []:
                    kept = grams[grams >> np.uint64(64 - tier) == 0] if tier else grams
                    keys = np.unique((kept & ~_TIER_BITS) | np.uint64(tier)).view(np.int64)
                    views[-1].append({
                        "tier": tier, "sampled": len(keys), "prefix": prefix_length(len(grams), len(keys), tier),
                        "keys": keys,
                    })
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes, "ref": refs, "views": views})

    kind = "array<struct<tier:int,sampled:int,prefix:int,keys:array<long>>>"
    described = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        rows, f"doc_id long, n_shingles long, ref long, views {kind}"
    )
    return described.withColumn("ref", F.when(F.col("n_shingles") > 0, F.col("ref")))


def shared_prefixes(described: DataFrame) -> DataFrame:
    """``ref, key``: the rare shingles under which a text can meet a similar one."""
    views = described.where("ref is not null").select("ref", F.explode("views").alias("view"))
    keys = views.select("ref", F.explode("view.keys").alias("key"))
    common = settle(
        keys.groupBy("key").agg(F.count("*").alias("rows"), F.min("ref").alias("low"), F.max("ref").alias("high"))
        .where("low < high").select("key", "rows")
    )
    tier = F.col("key").bitwiseAND(F.lit(int(_TIER_BITS))).cast("int")
    held = keys.join(common, "key").groupBy("ref", tier.alias("tier")).agg(
        F.sort_array(F.collect_set(F.struct("rows", "key"))).alias("held")
    )
    lengths = views.select("ref", "view.tier", "view.sampled", "view.prefix").distinct()
    own = F.col("sampled") - F.size("held")
    first = F.slice("held", 1, F.greatest(F.lit(0), F.least(F.col("prefix") - own, F.size("held"))))
    return held.join(lengths, ["ref", "tier"]).select(
        "ref", F.explode(first).alias("first")
    ).select("ref", "first.key")


def needed_overlap(first: int, second: int, threshold: int = THRESHOLD) -> int:
    """Smallest intersection of two sets of these sizes that reaches the threshold (in hundredths)."""
    return -(-threshold * (first + second) // (100 + threshold))


class PrefixTree:
    """Sorted sets in the order of a depth-first walk through their trie.

    ``shared[i]`` is the depth down to which set ``i`` follows the path of the one before.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
        self.sets = [sets[i] for i in self.order]
        self.shared = [0]
        for before, own in zip(self.sets, self.sets[1:], strict=False):
            size = min(len(before), len(own))
            differs = np.flatnonzero(before[:size] != own[:size])
            self.shared.append(int(differs[0]) if len(differs) else size)

    def similar(
        self, query: np.ndarray, skip: Callable[[int], bool], threshold: int = THRESHOLD, block: int = 128
    ) -> Iterator[tuple[int, int]]:
        """Positions of the sets similar to ``query`` and their overlap; ``skip`` leaves out some as the walk comes to them.

        ``hits[d]`` is the overlap of the current path down to depth ``d``. It
        is kept for the part that the next set shares, and a path is left as
        soon as what remains of it or of the query cannot reach the threshold.
        """
        hits, depth = np.zeros(1, dtype=np.int64), 0
        for place, own, shared in zip(self.order, self.sets, self.shared, strict=True):
            depth = min(depth, shared)
            if skip(place):
                continue
            hits = hits[: depth + 1]
            needed = needed_overlap(len(query), len(own), threshold)
            while True:
                ahead = len(query) - (np.searchsorted(query, own[depth - 1], side="right") if depth else 0)
                if hits[-1] + min(len(own) - depth, ahead) < needed:
                    break
                if depth == len(own):
                    yield place, int(hits[-1])
                    break
                step = own[depth : depth + block]
                at = np.minimum(np.searchsorted(query, step), len(query) - 1)
                hits = np.concatenate([hits, hits[-1] + np.cumsum(query[at] == step)])
                depth += len(step)


def search_clusters(queries: DataFrame, members: DataFrame, join_parts: bool = True) -> DataFrame:
    """Pairs ``ref, other, distance`` of each query and similar members of its cluster.

    Both sides hold ``cluster, ref, part, grams``, queries also the
    ``threshold`` from which a member is similar. Texts of one part are
    connected already and never paired. With ``join_parts``, a pair connects
    the parts of its texts, so a task returns fewer pairs than it has texts;
    without, all pairs are returned.

    A task gets a block of a cluster's queries and a block of its members, so
    its size has a bound.
    """
    blocks = members.groupBy("cluster").agg(F.ceil(F.count("*") / TRIE_SETS).cast("int").alias("tries")).join(
        queries.groupBy("cluster").agg(F.ceil(F.count("*") / QUERY_SETS).cast("int").alias("turns")), "cluster"
    )
    # Few and narrow rows, so that the sets move once only, to their tasks.
    blocks = bounded_broadcast(settle(blocks))

    def dealt(side: DataFrame, threshold, own: str, others: str) -> DataFrame:
        own_block, other_block = ("turn", "trie") if own == "turns" else ("trie", "turn")
        return side.join(blocks, "cluster").select(
            "cluster", "ref", "part", "grams", threshold.alias("threshold"),
            F.pmod(F.xxhash64("ref"), own).cast("int").alias(own_block),
            F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(other_block),
        )

    # Members have no threshold of their own.
    rows = dealt(members, F.lit(0), "tries", "turns").unionByName(dealt(queries, F.col("threshold"), "turns", "tries"))

    def match(group: pd.DataFrame) -> pd.DataFrame:
        thresholds, refs = group["threshold"].to_numpy(), group["ref"].to_numpy()
        sets = [np.frombuffer(grams, dtype=np.uint64) for grams in group["grams"]]
        parts, joined = group["part"].tolist(), {part: part for part in group["part"]}

        def root(i: int) -> int:
            part = parts[i]
            while joined[part] != part:
                joined[part] = part = joined[joined[part]]
            return part

        stored = np.flatnonzero(thresholds == 0)
        tree, found = PrefixTree([sets[i] for i in stored]), []
        for query in np.flatnonzero(thresholds).tolist():
            known = lambda place, query=query: root(stored[place]) == root(query)
            for place, shared in tree.similar(sets[query], known, int(thresholds[query])):
                other = stored[place]
                found.append((refs[query], refs[other], 1 - shared / (len(sets[query]) + len(sets[other]) - shared)))
                if join_parts:
                    joined[root(other)] = root(query)
        return pd.DataFrame(found, columns=["ref", "other", "distance"]).astype({"ref": "int64", "other": "int64"})

    return rows.groupBy("cluster", "turn", "trie").applyInPandas(match, "ref long, other long, distance double")


def link_pivots(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links between pivots and members of their clusters, and all pivots (``cluster, ref``).

    ``members`` holds ``cluster, ref, grams``. Every pair of texts of which one
    is a pivot is connected by the links if it is similar, and every other
    text has a link to a pivot.
    """
    spark, count = members.sparkSession, PIVOTS
    texts = members.count()
    # Each round has many steps, most of them over ids only.
    tasks, members = tasks_for(spark, texts), members.coalesce(tasks_for(spark, texts, SETS_PER_TASK))
    found = spark.createDataFrame([], "ref long, other long, distance double")
    pivots = spark.createDataFrame([], "cluster long, ref long")
    waiting = members.select("cluster", "ref")
    while True:
        turn = F.row_number().over(Window.partitionBy("cluster").orderBy(F.xxhash64("ref"), "ref"))
        chosen = waiting.withColumn("turn", turn).where(F.col("turn") <= count).select("cluster", "ref")
        chosen = settle(chosen.coalesce(tasks))
        if chosen.isEmpty():
            return found, pivots
        near = found.groupBy("other").agg(F.min("ref").alias("pivot"))
        near = bounded_broadcast(settle(near.coalesce(tasks)))
        open_clusters = bounded_broadcast(settle(chosen.select("cluster").distinct().coalesce(tasks)))
        asked = members.join(open_clusters, "cluster", "left_semi")
        placed = asked.join(near, asked["ref"] == near["other"], "left").select(
            "cluster", "ref", "grams", F.coalesce("pivot", "ref").alias("part")
        )
        queries = placed.join(bounded_broadcast(chosen), ["cluster", "ref"], "left_semi")
        queries = queries.withColumn("threshold", F.lit(THRESHOLD))
        found = settle(found.unionAll(search_clusters(queries, placed))).coalesce(tasks)
        pivots = settle(pivots.unionAll(chosen).coalesce(tasks))
        linked = found.select(F.col("other").alias("ref")).unionAll(pivots.select("ref"))
        waiting, count = settle(waiting.join(linked, "ref", "left_anti").coalesce(tasks)), count * MORE_PIVOTS


def link_groups(members: DataFrame, links: DataFrame, pivots: DataFrame) -> DataFrame:
    """Further links ``ref, other`` between texts that are no pivots and not connected by ``links``."""
    parts = components(links.select("ref", "other"), with_smallest=True).select(F.col("node").alias("ref"), F.col("component").alias("part"))
    own = links.join(pivots.select(F.col("ref").alias("other")), "other", "left_anti")
    own = own.groupBy(F.col("other").alias("ref")).agg(F.min(F.struct("distance", F.col("ref").alias("pivot"))).alias("own"))
    placed = settle(members.join(parts, "ref").join(own, "ref", "left").select("cluster", "ref", "part", "grams", "own.*"))
    # Only clusters in which texts other than pivots lie in several components have anything left.
    several = placed.where("pivot is not null").groupBy("cluster").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    placed = settle(placed.join(several.where("low < high").select("cluster"), "cluster", "left_semi"))
    if placed.isEmpty():
        return links.select("ref", "other").limit(0)
    others = placed.where("pivot is not null")
    extent = others.groupBy(F.col("pivot").alias("ref")).agg(F.max("distance").alias("extent"))
    around = placed.drop("pivot", "distance").join(extent, "ref").withColumn(
        "threshold", F.greatest(F.lit(1), F.floor(THRESHOLD - 100 * F.col("extent") - 1e-9).cast("int"))
    )
    near = search_clusters(around.drop("extent"), others.drop("pivot", "distance"), join_parts=False)
    # Each text near a foreign pivot meets the texts of that pivot that are near its own.
    texts = others.select(F.col("ref").alias("other"), "pivot", "part", "grams")
    sides = near.select("ref", "other").join(texts, "other").select(
        F.xxhash64(F.least("ref", "pivot"), F.greatest("ref", "pivot")).alias("cluster"),
        F.col("other").alias("ref"), "part", "grams", (F.col("pivot") < F.col("ref")).alias("first"),
    )
    sides = settle(sides)
    queries = sides.where("first").drop("first").withColumn("threshold", F.lit(THRESHOLD))
    return search_clusters(queries, sides.where("not first").drop("first")).select("ref", "other")


def link_near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links reach. A NULL text
    or one without words has no shingles and links with nothing. Equal texts
    are one node of the join, however many there are. Columns beside the two
    are ignored; an empty table gives no rows.
    """
    limit_batches(docs.sparkSession)
    described = settle(describe(docs))
    nodes = described.where("ref is not null").groupBy("ref").agg(F.min("doc_id").alias("node"))
    prefixes = settle(shared_prefixes(described))
    met = prefixes.join(prefixes.groupBy("key").agg(F.min("ref").alias("low")), "key").select("ref", "low")
    clusters = settle(components(met, with_smallest=True).select(
        F.col("node").alias("ref"), F.col("component").alias("cluster")
    ))
    members = settle(clusters.join(full_sets(docs, clusters.select("ref").join(nodes, "ref")), "ref"))
    links, pivots = link_pivots(members)
    links = links.select("ref", "other").unionAll(link_groups(members, links, pivots))

    links = links.join(nodes.select("ref", F.col("node").alias("a")), "ref")
    links = links.join(nodes.select(F.col("ref").alias("other"), F.col("node").alias("b")), "other").select("a", "b")
    nodes = nodes.join(components(links), "node", "left").select(
        "ref", F.coalesce("component", "node").alias("component_id")
    )
    return described.select("doc_id", "n_shingles", "ref").join(nodes, "ref", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``ref, grams`` (sorted hashes as bytes) of the ``wanted`` texts (``ref``, ``node``)."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            yield pd.DataFrame({"ref": batch["ref"], "grams": [shingle_set(text).tobytes() for text in batch["text"]]})

    wanted = settle(wanted.select("ref", F.col("node").alias("doc_id")))
    few = F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(few, "doc_id")
    return texts.select("ref", "text").mapInPandas(rows, "ref long, grams binary").dropDuplicates(["ref"])


def run_link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its shingles and its near-duplicate component."""
    return link_near_duplicates(documents(spark, folder))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without their near duplicates: of each component the one with the smallest ``doc_id`` stays.

    Rows are told apart by ``doc_id`` and text together, so ids may be NULL
    (they count as largest) or shared. Rows equal in both stay or go together.
    """
    key = F.xxhash64("doc_id", "text")
    linked = link_near_duplicates(docs.select(key.alias("doc_id"), "text"))
    linked = linked.select(F.col("doc_id").alias("near_key"), "component_id").distinct()
    rows = linked.join(docs.select(key.alias("near_key"), "doc_id").distinct(), "near_key")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "near_key"))
    kept = rows.groupBy("component_id").agg(smallest.alias("first")).select("first.near_key")
    return docs.withColumn("near_key", key).join(kept, "near_key", "left_semi").select(*docs.columns)
