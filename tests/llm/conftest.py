"""Small document tables with the odd rows that every corpus operator must bear."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: NULLs in every column but the key, empty and very long texts, ties and a repeated text.
ODD_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\n ", None, "a", 3),
    (4, "one two three four five six", "en", "b", 27),
    (5, "one two three four five six", "en", None, 27),
    (6, "word " * 60_000, "en", "a", 300_000),
    (7, "123 456 !!!", "de", "b", 11),
    (8, "é", "fr", "c", 1),
]


@pytest.fixture()
def odd_docs(spark):
    """The odd rows, a repeated row, and extra columns named like the operators' own."""
    docs = spark.createDataFrame([*ODD_ROWS, ODD_ROWS[3]], SCHEMA)
    clashing = ("size", "shard", "slot", "rank", "key", "ref", "part", "cluster", "target", "row", "ids", "start", "samples")
    return docs.selectExpr("*", *(f"'x' AS `{name}`" for name in clashing))


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
