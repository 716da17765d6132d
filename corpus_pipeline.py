"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and all but the last preserve
the input columns. Empty input produces empty output. See the operators in `stopwise.llm` for how
nulls and edge cases are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from stopwise.llm import bpe
from stopwise.llm.jobs import TRAINING_MIX, TRAINING_RANKS, training_labels
from stopwise.llm.mixing import mix
from stopwise.llm.near_duplicates import drop_near_duplicates
from stopwise.llm.quality import fit_quality_model, filter_by_quality
from stopwise.llm.secret_scan import mask_secrets
from stopwise.llm.tables import read_table, materialize_step
from stopwise.llm.vocabulary import read_rank_file, resolve_tokenizer_path
from stopwise.workspace import repartition_small_scan


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `sf_dir`. Keep all if there are no labels."""
    docs = repartition_small_scan(docs)
    return filter_by_quality(
        docs, fit_quality_model(docs, training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets without dropping documents and recompute `n_chars`, which is null for null text."""
    return mask_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that every source meets its target size."""
    return mix(docs, TRAINING_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and their count, `n_tokens`. Null text produces no tokens."""
    encoded_df = bpe.encode(
        repartition_small_scan(docs),
        read_rank_file(resolve_tokenizer_path(TRAINING_RANKS)),
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(stage(spark, docs, sf_dir))
    return docs
