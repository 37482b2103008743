"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `docs` is the previous stage's output and `sf_dir` is the directory of
the corpus tables. All stages but the last filter `docs` and preserve its schema, whatever the column names. Empty
input produces empty output. See the operators for how nulls, empty and long texts, ties and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.llm.corpus import read_corpus
from clipyard.llm.exact_dedup import drop_exact_duplicates
from clipyard.llm.frames import wrap_rows, checkpoint_and_free_shuffle, unwrap_rows
from clipyard.llm.mixing import MixTarget, mix_sources
from clipyard.llm.near_dedup import drop_near_duplicates
from clipyard.llm.queries import TOXICITY_THRESHOLD, build_packing_manifest, read_labels
from clipyard.llm.text import ascii_lower
from clipyard.llm.toxicity import score_toxicity, train_toxicity

# Mix sources as uniformly as a 90% token budget allows without upsampling, which would undo the deduplication.
MIX_TARGET = MixTarget(entropy=1.0, max_epochs=1.0, budget=0.9)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labels in `sf_dir`. Null texts are kept."""
    model = train_toxicity(
        read_corpus(spark, sf_dir, "documents"), read_labels(spark, sf_dir, "toxic")
    )
    scored_df = score_toxicity(wrap_rows(docs, text=F.col("text")), model)
    return unwrap_rows(scored_df.filter(F.col("score") < TOXICITY_THRESHOLD))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs, ascii_lower(F.col("text")))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample sources that exceed their target weight. Null is treated as a separate source."""
    wrapped_df = wrap_rows(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), text=F.col("text")
    )
    return unwrap_rows(mix_sources(wrapped_df, MIX_TARGET).rows)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into 2048-token sequences and return one row per document chunk."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each stage's output to shared storage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_and_free_shuffle(stage(spark, docs, sf_dir))
    return docs
