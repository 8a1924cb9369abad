"""From raw documents to packed training sequences.

Toxic documents go, one document of each near-duplicate group stays, passages that repeat across documents
are cut out, secrets are masked, and what is left is packed into sequences. Each stage takes the session,
the documents kept so far and the source folder; its result is written and read again before the next.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferline.llm import packing, secret_scan, simhash, substrings, toxicity
from waferline.llm.batches import free_name, stored
from waferline.sources.tables import table_path


def _recounted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with n_chars following the new text."""
    return docs.select(*[
        F.length("text").cast(docs.schema["n_chars"].dataType).alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in columns
    ])


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts; it is trained on the labelled ones among them."""
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    return toxicity.keep_clean(docs, toxicity.train(toxicity.labelled_sample(docs, labels)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document, that of the smallest doc_id, of each near-duplicate group."""
    return simhash.keep_one(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without passages that a document of a smaller doc_id holds."""
    return _recounted(substrings.without_repeats(docs, removed=free_name(docs, "removed")), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mask."""
    return _recounted(secret_scan.redact(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of a source folder."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
