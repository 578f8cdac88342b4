import numpy as np
import pytest

from taxilens.llm.mixing import mix_documents
from taxilens.llm.ngram_join import keep_one_of_each


def test_stages_pass_documents_on(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    text = "the house and the garden number {0} are there with the others and {1} trees stand around"
    rows = [(i, text.format(i, "many " * (i % 9)), "en", f"s{i % 3}", 0) for i in range(30)]
    # A made-up password, and a copy of a text that must go.
    rows += [(50, rows[3][1], "en", "s0", 0), (51, rows[4][1] + " password=abcdefgh", "en", "s1", 0), (52, None, "en", "s1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = {}
    for name, stage in pipeline.STAGES:
        docs = stage(spark, docs, "")
        kept[name] = docs.collect()
    ids = {name: {r["doc_id"] for r in rows} for name, rows in kept.items()}
    assert ids["known languages"] == {*range(30), 50, 51}
    assert 50 not in ids["near duplicates"] and 3 in ids["near duplicates"]
    assert not any("abcdefgh" in r["text"] for r in kept["secrets"])
    assert ids["packing"] == ids["source mix"] <= ids["secrets"]
    assert sum(len(np.frombuffer(r["ids"], "<u4")) for r in kept["packing"]) == sum(r["length"] for r in kept["packing"])


def test_rows_with_null_or_shared_ids_stay(spark):
    texts = [" ".join(f"{name}{i}" for i in range(20)) for name in "abcd"]
    rows = [(None, texts[0]), (None, texts[1]), (1, texts[2]), (1, texts[2]), (2, texts[3]), (2, texts[1]), (3, texts[3])]
    docs = spark.createDataFrame([(*row, "s") for row in rows], "doc_id long, text string, source string")
    kept = keep_one_of_each(spark, docs, "")
    wanted = [(None, texts[0]), (1, texts[2]), (1, texts[2]), (2, texts[1]), (2, texts[3])]
    order = lambda found: sorted(((r[0], r[1]) for r in found), key=lambda r: (r[0] or 0, r[1]))
    assert order(kept.collect()) == order(wanted)
    mixed = mix_documents(spark.createDataFrame([(*row, "s") for row in wanted], docs.schema), [1.0], 1.0, 1)
    assert order(mixed.collect()) == order(wanted)
