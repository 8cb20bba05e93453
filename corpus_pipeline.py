"""Prepares a corpus for training: keeps known languages, drops repeated passages and near-copies, mixes
sources and encodes the texts.

Each stage takes ``(spark, docs, tables_dir)``, works on every document its predecessor kept, and returns
the documents for the next one. ``run`` stores each stage's result on the cluster's shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.llm import byte_bpe, language_id, line_dedup, mixing, simhash
from shelfscope.llm.tables import read_table, stored

STAGES = [
    ("language ID", language_id.keep_known_languages),
    ("line dedup", line_dedup.cut_repeated_passages),
    ("SimHash near-dedup", simhash.keep_one_of_each_group),
    ("mixing sources to target weights", mixing.take_mix),
    ("byte-level BPE encoding and decoding", byte_bpe.encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoded corpus: ``documents`` after all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
