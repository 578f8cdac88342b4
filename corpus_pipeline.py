"""From raw documents to packed training sequences.

Each stage reads all that the stage before it kept:

1. documents in no known language go;
2. of each group of near duplicates one document stays;
3. secrets are replaced by a mark;
4. sources are mixed to their target weights;
5. the mix is tokenised and packed into training sequences.

The result of every stage is written as Parquet to the shared folder and read
again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilens.llm.language import keep_known_languages
from taxilens.llm.mixing import mix_for_training
from taxilens.llm.ngram_join import keep_one_of_each
from taxilens.llm.packing import pack_for_training
from taxilens.llm.secret_scan import redact_secrets
from taxilens.llm.tables import documents
from taxilens.session import scratch_path

STAGES = [
    ("known languages", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("secrets", redact_secrets),
    ("source mix", mix_for_training),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of training sequences, with their token ids, made from the ``documents`` table in ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
