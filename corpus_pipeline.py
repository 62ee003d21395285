"""Prepare a corpus of documents for training a language model.

Five stages, each reading what the one before wrote: toxic documents go, one
document of each near-duplicate group stays, secrets are masked, sources are
mixed to their target weights, and the texts become token ids.

A stage is a function of the session, the documents and the folder of the
input tables.  All but the last return documents with their columns as they
were.
"""

from pyspark.sql import DataFrame, SparkSession

from chartline.llm.byte_bpe import default_ranks, encode_documents
from chartline.llm.compression_toxicity import training_labels, without_toxic
from chartline.llm.ngram_join import one_of_each_group
from chartline.llm.secret_scan import mask_secrets
from chartline.llm.source_mix import apply_mix
from chartline.session import new_workdir, read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_toxic(docs, training_labels(spark, data_dir))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return one_of_each_group(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mask_secrets(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return apply_mix(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id`` and ``ids``, one row for each copy in the mix."""
    return encode_documents(docs, default_ranks())


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("secrets", hide_secrets),
    ("source mix", mix_by_source),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents through all stages; returns what the last one wrote."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_workdir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
