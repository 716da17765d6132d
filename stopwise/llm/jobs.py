"""Jobs that apply the corpus operators to full tables in a data directory and return compact results for auditing."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from stopwise.llm import bpe
from stopwise.llm.minhash import MinHashConfig
from stopwise.llm.mixing import MixConfig, plan_mix, cyclic_weights
from stopwise.llm.near_duplicates import near_duplicate_clusters
from stopwise.llm.neighbours import build_index, search
from stopwise.llm.quality import fit_quality_model, with_quality_score
from stopwise.llm.secret_scan import PATTERNS, with_secrets
from stopwise.llm.substrings import remove_repeated_spans
from stopwise.llm.tables import read_table
from stopwise.llm.token_counts import count_tokens
from stopwise.llm.urls import UrlRule, classify_urls, is_likely_spam
from stopwise.llm.vocabulary import (
    read_rank_file,
    read_tokenizer_json,
    resolve_tokenizer_path,
)
from stopwise.workspace import repartition_small_scan

TRAINING_RANKS = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER = "byte_bpe_50k.json"

TRAINING_MIX = MixConfig(cyclic_weights([3, 1, 2]), volume=1.5, max_repeats=2)

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def is_held_out() -> Column:
    """Check whether `doc_id` is in the holdout set: the third of documents whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels outside the holdout set as (`doc_id`, `label`) rows."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .selectExpr("doc_id", "quality AS label")
    )


def substring_dedup(
    spark: SparkSession, data_dir: str, min_words: int = 13
) -> DataFrame:
    """Count the words each document duplicates from earlier documents, and hash the remaining text."""
    deduped_df = remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_words
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and flag the holdout documents, which can be used to evaluate the model."""
    docs = _read_documents(spark, data_dir)
    scored_df = with_quality_score(
        docs, fit_quality_model(docs, training_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(
    spark: SparkSession, data_dir: str, config: MixConfig = TRAINING_MIX
) -> DataFrame:
    """Report how many words each document contributes to the training mix, with its source's size and target."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"), config)
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each crawled URL as allowed or blocked. Pages are unlabelled, so labels are derived from content."""
    pages = read_table(spark, data_dir, "pages")
    spam_labels = pages.select("url", is_likely_spam("html").alias("bad"))
    return classify_urls(pages.select("page_id", "url"), spam_labels, URL_RULES).drop(
        "url"
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Search all embeddings for the `k` nearest neighbours of each vector whose ID is a multiple of `query_step`."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(vectors), vectors.filter(col("vec_id") % query_step == 0), k
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its first document (the one to keep)."""
    return near_duplicate_clusters(
        _read_documents(spark, data_dir), MinHashConfig(shingle_words)
    )


def _digest_ids(lists: pa.Array) -> pa.Array:
    digests = [
        hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest() for ids in lists
    ]
    return pa.array(digests, pa.string())


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and hash the token IDs (32-bit little-endian) and the decoded bytes."""
    vocabulary = read_rank_file(resolve_tokenizer_path(TRAINING_RANKS, tokenizer_dir))
    return bpe.decode(
        bpe.encode(_read_documents(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        arrow_udf(_digest_ids, "string")("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a context window of `limit` tokens."""
    vocabulary = read_tokenizer_json(
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return count_tokens(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, and count and hash the pattern-matched ones. Secret values are never output."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return with_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )
