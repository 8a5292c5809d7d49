"""From raw documents to packed training sequences.

Each stage is a function of (spark, documents, folder of tables).  What it returns is written
as Parquet and read by the next stage; all but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cinelake.llm.mixing import mixed_documents
from cinelake.llm.near_duplicates import near_duplicates
from cinelake.llm.packing import pack, tokenise
from cinelake.llm.secrets import redact_secrets
from cinelake.llm.toxicity import train_toxicity, without_toxic
from cinelake.operators.common import materialise
from cinelake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that a classifier trained on the toxic labels rejects."""
    return without_toxic(docs, train_toxicity(docs, read_table(spark, root, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, by runs of five words."""
    dropped = materialise(near_duplicates(docs, shingle=5).filter("not kept").select("doc_id").distinct())
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts, encoded ones included."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take from each source what its weight asks for."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the texts and place every piece in a sequence of 4096 tokens.

    The tokenizer is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    return pack(materialise(tokenise(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages on the table ``documents`` in ``root`` and return the packed pieces."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, root))
    return docs
