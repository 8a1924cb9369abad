"""Jobs over the text tables of a source folder: one function for each, (spark, source_dir) -> DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferline.llm import bpe, clusters, packing, pii, quality, secret_scan, simhash, substrings, topk, toxicity, wrappers
from waferline.sources.tables import table_path


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge(_read(spark, source_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_read(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five vectors of highest inner product with every fiftieth vector, out of all."""
    vectors = _read(spark, source_dir, "embeddings")
    return topk.top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return bpe.token_digests(bpe.decode(bpe.encode(_read(spark, source_dir, "documents"))))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a model trained on the labelled ones."""
    docs = _read(spark, source_dir, "documents")
    model = toxicity.train(toxicity.labelled_sample(docs, _read(spark, source_dir, "labels")))
    return toxicity.score(docs, model)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without passages that another document holds, and the spans removed."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text")
    return substrings.without_repeats(docs)


def secrets_found(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spans of secrets in every document."""
    return secret_scan.summary(secret_scan.scan(_read(spark, source_dir, "documents").select("doc_id", "text")))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4096."""
    return packing.pack_documents(_read(spark, source_dir, "documents"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    docs = _read(spark, source_dir, "documents")
    return pii.summary(pii.scan(docs, pii.train(docs)))


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster of every vector of 64 components, out of eight."""
    return clusters.cluster(_read(spark, source_dir, "embeddings"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article of every web page, without the layout of its site."""
    return wrappers.with_main_text(_read(spark, source_dir, "pages").select("page_id", "url", "html"))
