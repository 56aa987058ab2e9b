"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before stored, and drops or changes documents by its own
operator.  The last one returns the packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perilscope.lake import Lake
from perilscope.llm.exact_dedup import LOADS, drop_copies, new_index
from perilscope.llm.packing import pack
from perilscope.llm.secret_scan import mask_secrets
from perilscope.llm.simhash import drop_near_copies
from perilscope.llm.tokens import tokenizer_path
from perilscope.llm.toxicity import learn, toxicity
from perilscope.sources.inputs import read_input


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic, by a model of the labelled ones."""
    judge = toxicity(learn(read_input(spark, sf_dir, "documents"), read_input(spark, sf_dir, "labels")))
    return docs.where(judge("text")["score"] < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    lake = Lake.fresh(spark, "pipeline-exact")
    return drop_copies(docs, new_index(spark, lake, docs.count()), lake, LOADS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near copies."""
    return drop_near_copies(docs, Lake.fresh(spark, "pipeline-simhash"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked."""
    return mask_secrets(docs, Lake.fresh(spark, "pipeline-secrets"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document in training sequences of 4096 tokens."""
    return pack(docs, tokenizer_path(), Lake.fresh(spark, "pipeline-packing"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", mask_credentials),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to ``documents``, each to the stored result of the one before."""
    lake, docs = Lake.fresh(spark, "pipeline"), read_input(spark, sf_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        docs = lake.replace(stage(spark, docs, sf_dir), "stages", f"stage_{n}")
    return docs
