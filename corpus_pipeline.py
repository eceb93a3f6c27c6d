"""From raw documents to encoded training data, one stored stage after another.

Each stage takes the documents that the one before has kept:

1. quality rules drop junk,
2. toxicity drops insulting documents,
3. the n-gram join keeps one document of each group of near copies,
4. mixing repeats small sources, within a limit, towards even weights,
5. SentencePiece encoding turns texts into ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.llm.components import stored
from paddock.llm.piece_codec import encode_documents
from paddock.llm.quality import keep_good_documents
from paddock.llm.similar_sets import drop_similar_documents
from paddock.llm.temperature_mix import mix_documents
from paddock.llm.toxicity import drop_toxic_documents

STAGES = [
    ("quality rules", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("near copies", drop_similar_documents),
    ("source mix", mix_documents),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
