"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All but
the last return exactly the `documents` schema, with `n_chars` recomputed where the text changed.
See each operator for how it handles nulls, empty text and duplicate rows. Empty input produces
empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from spokewise.llm.lines import drop_common_lines
from spokewise.llm.mixing import mix_sources
from spokewise.llm.packing import measure_documents, pack_sequences
from spokewise.llm.quality import score_quality
from spokewise.llm.queries import (
    QUALITY_THRESHOLD,
    SOURCE_WEIGHTS,
    read_corpus_table,
    quality_model,
)
from spokewise.llm.simhash import drop_near_duplicates, cluster_by_simhash
from spokewise.session import build_session
from spokewise.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a model trained on the corpus directory's labels."""
    scored = score_quality(docs, quality_model(spark, sf_dir))
    return scored.where(col("score") >= QUALITY_THRESHOLD).select(*DOCUMENT_COLUMNS)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line shared by three or more documents in only one. No documents are dropped."""
    return _recompute_n_chars(drop_common_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster, linking at Hamming distance 4 or less."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_near_duplicates(
        docs, cluster_by_simhash(docs, shingle_words=4, max_distance=4)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its weight, truncating one document per source."""
    return _recompute_n_chars(mix_sources(docs, SOURCE_WEIGHTS).documents())


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-word sequences, with copies of a document in separate sequences."""
    return pack_sequences(measure_documents(docs)).drop("row_key")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_common_lines),
    ("simhash_dedup", remove_near_duplicates),
    ("source_mix", mix_to_weights),
    ("sequence_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder that holds documents and labels")
    parser.add_argument("save", help="a new folder for the placements")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.save)
