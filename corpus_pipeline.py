"""Cleaning a document corpus for training, stage by stage.

Each stage is a function of (spark, docs, sf_dir) that returns a DataFrame;
its result is written as Parquet and read again as the next stage's documents.
The last stage turns what is left into tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from policyflow.llm.bpe_automaton import token_digests
from policyflow.llm.decontamination import clean_documents
from policyflow.llm.near_copies import one_of_each
from policyflow.llm.quality_rules import passing_documents
from policyflow.llm.tables import table
from policyflow.llm.token_pieces import read_tokenizer
from policyflow.llm.toxicity import acceptable_documents, learn_toxicity
from policyflow.session import stage


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return passing_documents(docs)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, by a model fitted on the labelled ones."""
    return acceptable_documents(docs, learn_toxicity(docs, table(spark, sf_dir, "labels")))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return clean_documents(docs, table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the documents, encoded and decoded again."""
    return token_digests(docs, read_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxicity),
    ("near copies", near_copies),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
