"""Queries that run each operator on a full table with production settings.

The data directory contains ``documents.parquet`` (doc_id, text, source), ``labels.parquet``
(doc_id, quality, toxic) and ``pages.parquet`` (page_id, url, html). Vocabularies are loaded from
the directory set in the ``TOKENIZER_DIR`` environment variable. Queries write files to a scratch
directory, and large outputs are reported as counts and digests.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2

from tillbook.llm.bpe import round_trip
from tillbook.llm.exact_dedup import mark_exact_duplicates, without_whitespace
from tillbook.llm.mixing import plan_mix, assign_cyclic_weights
from tillbook.llm.near_dedup import SimilarityConfig, group_near_duplicates
from tillbook.llm.page_labels import label_pages
from tillbook.llm.passages import remove_repeated_passages
from tillbook.llm.quality import score_quality, train_quality
from tillbook.llm.tables import text_or_empty
from tillbook.llm.text_counts import COUNT_COLUMNS
from tillbook.llm.token_files import read_documents, write_token_files
from tillbook.llm.toxicity import score_toxicity, train_toxicity
from tillbook.llm.url_filter import UrlRule, fit_template_tree, classify_urls
from tillbook.llm.warc import index_payloads, read_warc, write_warc
from tillbook.session import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
MIX_OPTIONS = {"budget": 1.5, "max_epochs": 2}
TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(file_format: str) -> str:
    """Return the byte-level vocabulary's path: a ``tiktoken`` rank file or ``json`` tokenizer."""
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.{file_format}"


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and id and text digests."""
    return round_trip(
        table(spark, data_dir, "documents"), vocabulary("tiktoken")
    ).select(
        "doc_id",
        expr("length(token_bytes) DIV 4").alias("n_tokens"),
        sha2("token_bytes", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repeat counts, quality score and filter result."""
    docs = table(spark, data_dir, "documents")
    model = train_quality(docs, table(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "quality"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by at least 85% similarity of their five-word shingles."""
    return group_near_duplicates(
        table(spark, data_dir, "documents"), SimilarityConfig(threshold=0.85)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, up to two epochs."""
    docs = table(spark, data_dir, "documents")
    mix_plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), **MIX_OPTIONS
    )
    sampled_words = (col("size") * col("repeats")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "repeats"
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Arrow token files, then read back each document's offset and checksum."""
    output_dir = create_scratch_folder(spark)
    write_token_files(
        table(spark, data_dir, "documents"), output_dir, vocabulary("json"), end_id=0
    )
    checksum = crc32("token_bytes").alias("ids_crc32")
    return read_documents(output_dir).select("doc_id", "start", "n_tokens", checksum)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the rules or templates learned from page content."""
    pages = table(spark, data_dir, "pages")
    classified_pages = classify_urls(
        pages, fit_template_tree(label_pages(pages)), URL_RULES
    )
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that have a near duplicate in an earlier document."""
    cleaned = remove_repeated_passages(table(spark, data_dir, "documents"))
    has_duplicate_passage = (col("is_source") | (col("n_removed_words") > 0)).alias(
        "has_duplicate_passage"
    )
    return cleaned.select(
        "doc_id",
        has_duplicate_passage,
        "n_removed_words",
        "is_source",
        "passages",
        "clean_text",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC (large duplicates as revisit records) and read back sizes and digests."""
    output_dir = create_scratch_folder(spark)
    write_warc(table(spark, data_dir, "pages"), output_dir)
    return index_payloads(read_warc(output_dir)).drop("url", "file", "offset")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs = table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_toxicity(docs, table(spark, data_dir, "labels").where(~is_held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and mark one to keep per group."""
    digest = sha2(without_whitespace(text_or_empty()), 256).alias("text_sha256")
    marked_docs = mark_exact_duplicates(table(spark, data_dir, "documents"))
    return marked_docs.select("doc_id", "keep_id", "group_size", "kept", digest)
