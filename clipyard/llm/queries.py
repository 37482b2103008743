"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions.reuse import project_once
from clipyard.llm.corpus import read_corpus
from clipyard.llm.embedding_dedup import cluster_embeddings
from clipyard.llm.exact_dedup import mark_exact_duplicates
from clipyard.llm.frames import (
    checkpoint_and_free_shuffle,
    limit_arrow_batch_size,
    text_or_empty,
)
from clipyard.llm.mixing import MixTarget, mix_sources
from clipyard.llm.near_dedup import cluster_near_duplicates
from clipyard.llm.packing import pack_documents
from clipyard.llm.quality import score_quality, train_quality
from clipyard.llm.substring_dedup import remove_repeated_passages
from clipyard.llm.text import ascii_lower, count_words, normalize_whitespace
from clipyard.llm.toxicity import score_toxicity, train_toxicity
from clipyard.llm.url_filter import extract_aliases, apply_url_rules

# Minimum scores for classifying a text as high quality and as toxic, respectively.
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.3, 0.7
# URL filter rules for the crawl, as (host, path, action).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# The training run's tokenizer file and end-of-document token id.
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out one fifth from training for evaluation."""
    documents = read_corpus(spark, data_dir, "documents")
    is_held_out = _is_in_fold(0, 5)
    model = train_quality(
        documents, read_labels(spark, data_dir, "quality").filter(~is_held_out)
    )
    return _select_predictions(
        score_quality(documents, model), is_held_out, QUALITY_THRESHOLD
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on the crawl's URL rules and the aliases declared by the pages."""
    pages = read_corpus(spark, data_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return apply_url_rules(
        pages.select("page_id", "url"), rules, extract_aliases(pages)
    ).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one third from training for evaluation."""
    documents = read_corpus(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1, 3)
    model = train_toxicity(
        documents, read_labels(spark, data_dir, "toxic").filter(~is_held_out)
    )
    return _select_predictions(
        score_toxicity(documents, model), is_held_out, TOXICITY_THRESHOLD
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the document to keep in each group."""
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return mark_exact_duplicates(documents, ascii_lower(F.col("text"))).drop("text")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in a source-balanced mixture the same size as the corpus."""
    documents = read_corpus(spark, data_dir, "documents")
    token_counts = documents.select(
        "doc_id", "source", count_words(F.col("text")).alias("n_tokens")
    )
    return mix_sources(
        token_counts, MixTarget(entropy=0.999, max_epochs=4), F.col("n_tokens")
    ).rows


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words found in an earlier document; return word counts and the remaining text's hash."""
    cleaned = remove_repeated_passages(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(normalize_whitespace(text_or_empty()), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the position of each piece."""
    return build_packing_manifest(read_corpus(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a 0.8 similarity threshold."""
    return cluster_near_duplicates(read_corpus(spark, data_dir, "documents"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings with cosine similarity of at least 0.9 and keep one per connected component."""
    return cluster_embeddings(read_corpus(spark, data_dir, "embeddings"))


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one label column in the (`doc_id`, `label`) schema that the classifiers expect."""
    return read_corpus(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents and replace each piece's token ids with a CRC32. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = pack_documents(documents, tokenizer_file, END_ID, word_by_word=True)
    with limit_arrow_batch_size(documents.sparkSession):
        return checkpoint_and_free_shuffle(
            pieces.withColumn("token_ids", F.crc32("token_ids")).withColumnRenamed(
                "token_ids", "ids_crc32"
            )
        )


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _select_predictions(
    scored: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
