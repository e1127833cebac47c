"""One function of (spark, folder) per job; the folder holds the tables as <name>.parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import decontamination, inner_product_topk, language_filters, line_templates, ngram_join
from dockflow.llm import filter_audit, fingerprint_groups, html_text, piece_sampling, secret_ownership, toxicity
from dockflow.llm.common import held_out, table


def nearest_by_inner_product(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    vectors = inner_product_topk.scaled_vectors(table(spark, folder, "embeddings"))
    return inner_product_topk.top_inner_products(vectors)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return (html_text.extract_text(table(spark, folder, "pages"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of near-duplicates of every document."""
    return ngram_join.similar_texts(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.filter(~held_out()).join(labels, "doc_id"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two segmentations into model pieces of every document, and whether each decodes to its text."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return piece_sampling.sample_segmentations(docs, piece_sampling.read_model()).drop("text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from texts outside the held-out fifth."""
    docs = table(spark, folder, "documents")
    model = language_filters.fit_filter(docs.filter(~held_out()))
    return language_filters.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans and verdicts of the secrets in every document; a document stands for a
    repository and its source for the owner."""
    return secret_ownership.secret_report(secret_ownership.scan_secrets(table(spark, folder, "documents")))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(table(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group that near-equal fingerprints make."""
    return fingerprint_groups.fingerprint_groups(table(spark, folder, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in each of their 120 orders, per language."""
    return filter_audit.audit_orders(filter_audit.failure_cells(table(spark, folder, "documents"), table(spark, folder, "labels")))
