"""Queries that run each operator on a corpus directory with production parameters.

A corpus directory contains `documents`, `labels`, `pages` and `embeddings`, each as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from spokewise.llm.extraction import extract_main_text
from spokewise.llm.identifiers import IDENTIFIER_TYPES
from spokewise.llm.language import fit_language_model, identify_language
from spokewise.llm.lines import drop_common_lines
from spokewise.llm.mixing import mix_sources
from spokewise.llm.packing import measure_documents, pack_sequences
from spokewise.llm.projection import cluster_embeddings
from spokewise.llm.quality import fit_quality_model, score_quality
from spokewise.llm.rule_ensemble import RuleEnsemble
from spokewise.llm.sanitisation import sanitise
from spokewise.llm.search import build_index, quantise_embeddings
from spokewise.llm.simhash import cluster_by_simhash
from spokewise.llm.words import text_or_empty
from spokewise.sources.files import literal_glob
from spokewise.sources.scratch import materialize

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

# Minimum score for a document to be classified as high quality.
QUALITY_THRESHOLD = 0.7


def read_corpus_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{literal_glob(str(corpus).rstrip('/'))}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 25% held out from training. False for a null id."""
    bucket = crc32(col("doc_id").cast("string")) % 4
    return bucket.eqNullSafe(2).alias("held_out")


def quality_model(spark: SparkSession, corpus: str) -> RuleEnsemble:
    """Fit the quality model on the corpus's labelled documents, excluding the holdout set."""
    labels = read_corpus_table(spark, corpus, "labels").where(~held_out())
    return fit_quality_model(read_corpus_table(spark, corpus, "documents"), labels)


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix, using up to 3 epochs."""
    return mix_sources(
        read_corpus_table(spark, corpus, "documents"), SOURCE_WEIGHTS
    ).shares()


def html_extraction(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract each page's main text, along with its length and the path where it was found."""
    return extract_main_text(read_corpus_table(spark, corpus, "pages")).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars"), "path"
    )


def language_id(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = read_corpus_table(spark, corpus, "documents")
    model = fit_language_model(docs.where(~held_out()))
    return identify_language(docs, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def simhash_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its cluster at Hamming distance <= 4."""
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    clusters = cluster_by_simhash(read_corpus_table(spark, corpus, "documents"))
    return clusters.select("doc_id", hex_fingerprint, "component_id")


def embedding_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each vector's link count (same label, cosine >= 0.93), cluster and `kept` flag."""
    clusters = cluster_embeddings(read_corpus_table(spark, corpus, "embeddings"))
    return clusters.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def quality_classifier(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's quality score and whether it meets `QUALITY_THRESHOLD`."""
    scored = score_quality(
        read_corpus_table(spark, corpus, "documents"), quality_model(spark, corpus)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(), "score", predicted)


def sequence_packing(spark: SparkSession, corpus: str) -> DataFrame:
    """Pack documents into 2,048-word sequences, each with up to 3 sources and no near-duplicates."""
    docs = read_corpus_table(spark, corpus, "documents")
    clusters = (
        cluster_by_simhash(docs)
        .selectExpr("row_key", "component_id AS cluster")
        .distinct()
    )
    doc_sizes = measure_documents(docs).drop("cluster").join(clusters, "row_key")
    return pack_sequences(doc_sizes).drop("row_key")


def pii_sanitisation(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's PII counts by type, a digest of its entity spans, and all spans."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span.kind == kind)

    def format_spans(*kinds: str) -> Column:
        spans = concat(*map(filter_spans, kinds))
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return sanitise(read_corpus_table(spark, corpus, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_TYPES
        ),
        sha2(format_spans(*IDENTIFIER_TYPES), 256).alias("base_sha256"),
        format_spans(*IDENTIFIER_TYPES, "term").alias("spans"),
    )


def top_k_search(spark: SparkSession, corpus: str) -> DataFrame:
    """Find the top 10 matches by integer inner product for vectors whose id is divisible by 100."""
    vectors = materialize(
        quantise_embeddings(read_corpus_table(spark, corpus, "embeddings"))
    )
    return build_index(vectors).search(vectors.where(col("vec_id") % 100 == 0))


def line_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Drop common lines and return each document's line counts and a digest of the remaining text."""
    digest = sha2(text_or_empty("text"), 256).alias("kept_sha256")
    cleaned = drop_common_lines(read_corpus_table(spark, corpus, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)
