"""Secrets in texts: known patterns, and strings that pass a battery of randomness tests.

Three patterns find assigned passwords, access keys and long hexadecimal
strings. Any other run of 20 or more key characters is tested. Its encoding is
inferred from its characters, which gives each one a rank among equally likely
symbols. A generated key then shows

* equal counts in equal parts of the alphabet (chi-squared test),
* as many runs above and below the middle as chance gives (runs test),
* no correlation of neighbours (serial correlation test),
* if it has no digit, rare letters as often as common ones (weighted uniformity test).

The smallest of the p-values, corrected for their number, says how
surely a string is *not* random. Identifiers, paths and words fail clearly.
Short strings can fail less clearly than long ones, so false discoveries are
controlled within classes of equal length: the Benjamini-Hochberg bound of a
class, taken over all documents, decides which of its strings are cleared.
The strings that stay are reported as secrets.

Everything is a column expression. The bounds, one number per length class,
are the only data that reach the driver.
"""

from __future__ import annotations

from math import log
from statistics import mean, pstdev

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilens.llm.tables import documents

#: Patterns, the group whose length counts, and the length it needs.
PATTERNS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
FALSE_DISCOVERIES = 0.05
#: p-values are counted in steps of this size, rounded up.
P_STEP = 0.001

#: Encodings from the narrowest: the characters that tell it, and its symbols in order.
ENCODINGS = (
    ("[0-9]+", "0123456789"),
    ("[0-9a-f]+", "0123456789abcdef"),
    ("[0-9A-F]+", "0123456789ABCDEF"),
    ("[a-z]+", "abcdefghijklmnopqrstuvwxyz"),
    ("[A-Z]+", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("[A-Z2-7]+", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("[a-z0-9]+", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("[A-Z0-9]+", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("[A-Za-z]+", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
)
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: Percent of the letters a to z in running text, the mean of English, French, German and Spanish.
LETTER_SHARES = (
    8.7, 1.4, 3.2, 4.7, 14.0, 1.4, 1.9, 3.0, 6.8, 0.4, 0.6, 4.5, 2.8,
    7.6, 6.1, 1.9, 0.6, 6.6, 7.4, 6.8, 4.1, 1.2, 1.1, 0.2, 0.8, 0.5,
)
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,found:string>>"


def located(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0, rank: int = 0) -> Column:
    """Matches with their code point positions; those whose ``group`` is shorter than ``least`` are left out.

    The texts between the matches, found by splitting, give the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    steps = F.arrays_zip(gaps.alias("gap"), found.alias("found"), measured.alias("measured"))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + F.length(step["gap"])
        end = start + F.length(step["found"])
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
            step["found"].alias("found"),
        )
        spans = F.when(F.length(step["measured"]) >= least, F.array_append(state["spans"], span))
        return F.struct(end.alias("at"), spans.otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(SPANS)
    begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(steps, begin, add, lambda state: state["spans"])).otherwise(none)


def upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (logistic approximation, error below 0.0002)."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def symbol_ranks(found: Column) -> Column:
    """Each character's place in the alphabet of the inferred encoding, evenly spread over 0 to 1."""
    plain = F.translate(found, "-_", "+/")
    alphabet = F.lit(BASE64)
    for characters, symbols in reversed(ENCODINGS):
        alphabet = F.when(found.rlike(f"^{characters}$"), symbols).otherwise(alphabet)
    return F.transform(F.split(plain, ""), lambda c: (F.position(c, alphabet) - 0.5) / F.length(alphabet))


def not_random(ranks: Column) -> Column:
    """p-value of the three tests together, given the symbol ranks: small if the string is surely not random."""

    def add(state: Column, rank: Column) -> Column:
        above = rank > 0.5
        turned = (state["last"] >= 0) & (above != (state["last"] > 0.5))
        product = F.when(state["last"] >= 0, (rank - 0.5) * (state["last"] - 0.5)).otherwise(0.0)
        quarters = [
            (state[f"q{q}"] + F.when(F.floor(rank * 4) == q, 1.0).otherwise(0.0)).alias(f"q{q}") for q in range(4)
        ]
        return F.struct(
            rank.alias("last"), (state["runs"] + F.when(turned, 1.0).otherwise(0.0)).alias("runs"),
            (state["product"] + product).alias("product"), *quarters,
        )

    def combine(state: Column) -> Column:
        n = sum(state[f"q{q}"] for q in range(4))
        low, high = state["q0"] + state["q1"], state["q2"] + state["q3"]
        squares = sum((state[f"q{q}"] - n / 4) * (state[f"q{q}"] - n / 4) for q in range(4)) / (n / 4)
        uniform = upper_tail((F.cbrt(squares / 3) - (1 - 2 / 27)) / (2 / 27) ** 0.5)
        expected = 2 * low * high / n + 1
        spread = F.sqrt((expected - 1) * (expected - 2) / (n - 1))
        runs = F.when(spread > 0, 2 * upper_tail(F.abs(state["runs"] - expected) / spread)).otherwise(0.0)
        serial = 2 * upper_tail(F.abs(12 * state["product"] / F.sqrt(n - 1)))
        return F.least(F.lit(1.0), 3 * F.least(uniform, runs, serial))

    begin = F.struct(
        F.lit(-1.0).alias("last"), F.lit(1.0).alias("runs"), F.lit(0.0).alias("product"),
        *(F.lit(0.0).alias(f"q{q}") for q in range(4)),
    )
    return F.aggregate(ranks, begin, add, combine)


def like_words(found: Column) -> Column:
    """p-value of the letters' weights: small if common letters are too frequent for equally likely ones."""
    weights = [log(share) for share in LETTER_SHARES]
    letters = F.regexp_replace(F.lower(found), "[^a-z]", "")
    weight = lambda letter: F.coalesce(F.get(F.array(*map(F.lit, weights)), F.ascii(letter) - ord("a")), F.lit(0.0))
    total = F.aggregate(F.split(letters, ""), F.lit(0.0), lambda total, letter: total + weight(letter))
    size = F.length(letters)
    return F.when(size > 0, upper_tail((total - size * mean(weights)) / (pstdev(weights) * F.sqrt(size)))).otherwise(0.0)


def surely_not_random(found: Column) -> Column:
    """p-value of all tests that apply to a string."""
    p = not_random(symbol_ranks(found))
    return F.when(found.rlike("[0-9]"), p).otherwise(F.least(F.lit(1.0), p * 4 / 3, 4 * like_words(found)))


def tested(text: Column) -> Column:
    """Candidate strings with the length class and the p-value (in whole steps) that decide on them."""
    return F.transform(
        located(text, "random", CANDIDATE, rank=len(PATTERNS)),
        lambda span: F.struct(
            span.alias("span"),
            F.floor(F.log2(F.length(span["found"]))).cast("int").alias("length_class"),
            F.ceil(surely_not_random(span["found"]) / P_STEP).cast("int").alias("steps"),
        ),
    )


def clearing_bounds(docs: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> dict[int, int]:
    """For each length class, the p-value steps up to which its strings are cleared as not random."""
    counts = docs.select(F.explode(tested(F.col("text"))).alias("test")).groupBy("test.length_class", "test.steps")
    up_to = Window.partitionBy("length_class").orderBy("steps")
    ranked = counts.count().select(
        "length_class", "steps", F.sum("count").over(up_to).alias("rank"),
        F.sum("count").over(Window.partitionBy("length_class")).alias("tests"),
    )
    passed = ranked.where(F.col("steps") * P_STEP <= false_discoveries * F.col("rank") / F.col("tests"))
    return dict(passed.groupBy("length_class").agg(F.max("steps")).collect())


def find_secrets(docs: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """``docs`` with ``known_spans`` and ``random_spans``, arrays of ``(start, rank, end, kind, found)``.

    Known spans match a pattern; random ones pass the battery and touch no
    known span. Positions count code points, ends are exclusive. A NULL text
    counts as empty and has no spans; an empty table gives no rows. Columns of
    ``docs`` with these two names are replaced.
    """
    cleared = clearing_bounds(docs, false_discoveries)
    text = F.coalesce("text", F.lit(""))
    known = F.sort_array(F.concat(*(
        located(text, kind, pattern, group, least, rank)
        for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())
    )))
    bounds = F.create_map(*(F.lit(n) for pair in cleared.items() for n in pair)) if cleared else None

    def stays(test: Column) -> Column:
        bound = F.coalesce(F.element_at(bounds, test["length_class"]), F.lit(0)) if cleared else F.lit(0)
        span = test["span"]
        touched = F.exists("known_spans", lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
        return (test["steps"] > bound) & ~touched

    found = docs.withColumn("known_spans", known)
    return found.withColumn("random_spans", F.transform(F.filter(tested(text), stays), lambda test: test["span"]))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span in order, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``[SECRET]``."""

    def add(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        fresh = F.when(span["start"] >= state["at"], F.concat(state["out"], between, F.lit("[SECRET]")))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), fresh.otherwise(state["out"]).alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = F.aggregate(
        spans, begin, add, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    )
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def run_find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = find_secrets(documents(spark, folder).select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("known_spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(spans_text(F.col("known_spans")).cast("binary"), 256).alias("base_sha256"),
        spans_text(F.sort_array(F.concat("known_spans", "random_spans"))).alias("spans"),
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, their secrets replaced by a mark; ``n_chars`` follows the new text."""
    found = find_secrets(docs.select(F.struct(*docs.columns).alias("row"), "text"))
    spans = F.sort_array(F.concat("known_spans", "random_spans"))
    clean = found.select("row", redacted(F.col("text"), spans).alias("clean"))
    columns = {name: F.col("row")[name] for name in docs.columns} | {"text": F.col("clean")}
    if "n_chars" in columns:
        length = F.length("clean").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("clean") == F.col("row.text"), columns["n_chars"]).otherwise(length)
    return clean.select(*(column.alias(name) for name, column in columns.items()))
