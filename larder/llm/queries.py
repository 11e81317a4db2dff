"""Queries that run each corpus operator on a full table, using production settings.

Input tables in the data directory:

documents   doc_id, text, lang, source, n_chars
labels      doc_id, quality, toxic (for a subset of the documents)
pages       page_id, url, html
embeddings  vec_id, embedding
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.errors import ConfigError
from larder.llm import bpe, quality_rules, url_filter, warc
from larder.llm.arrays import to_binary_array, list_lengths, lengths_to_offsets
from larder.llm.embedding_dedup import embedding_groups
from larder.llm.frames import stage
from larder.llm.jaccard_join import jaccard_groups
from larder.llm.license_scan import scan_licenses
from larder.llm.license_templates import CATEGORIES
from larder.llm.lm_scoring import score_documents
from larder.llm.mixing import mix_sources, temperature_weights
from larder.llm.sentencepiece_model import read_ranks, serialise_model
from larder.llm.substring_dedup import remove_repeated_spans
from larder.llm.url_filter import Rule
from larder.llm.words import split_words
from larder.queries.inputs import table
from larder.sources.scratch import new_scratch_path

URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def load_tokenizer_model(tokenizer_dir: str | None = None) -> bytes:
    """Build the model from `VOCABULARY_FILE` in `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ConfigError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return serialise_model(read_ranks(Path(tokenizer_dir, VOCABULARY_FILE)))


def compute_document_quality(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Compute document quality metrics, using a blocklist learned from the `labels` table."""
    blocklist = quality_rules.learn_blocklist(docs, table(spark, data_dir, "labels"))
    return quality_rules.build_quality_metrics(docs, blocklist)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mix, weighting sources by the square root of their size."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, temperature_weights(docs))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    docs = table(spark, data_dir, "documents")
    return jaccard_groups(docs, shingle_words=3, percent=90).drop("key")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, falling back to a tree model."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    model = url_filter.train_url_model(url_filter.label_by_seed_words(pages))
    return url_filter.filter_urls(pages, model, URL_RULES).drop("url")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    docs = table(spark, data_dir, "documents")
    model = load_tokenizer_model()
    id_bytes = F.arrow_udf(_encode_little_endian, "binary")("token_ids")
    return bpe.decode(bpe.encode(docs, model), model).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(id_bytes, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _encode_little_endian(id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().to_numpy().astype(np.dtype("<u4"))
    return to_binary_array(ids, lengths_to_offsets(list_lengths(id_lists)))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files in shared scratch storage and read back the record metadata."""
    warc_dir = new_scratch_path(spark)
    warc.write_warc(table(spark, data_dir, "pages"), warc_dir)
    return warc.resolve_revisits(
        stage(warc.read_warc(spark, warc_dir).drop("payload"))
    ).select(
        "page_id",
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a stupid-backoff trigram model built from all other documents."""
    return score_documents(table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and their most restrictive category."""
    matches = F.col("licenses")
    categories = (
        F.when(F.array_contains(matches["category"], name), name)
        for name in CATEGORIES[::-1]
    )
    license_names = F.array_join(
        F.sort_array(F.array_distinct(matches["license"])), ","
    )
    return scan_licenses(table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size(matches).cast("long").alias("n_notices"),
        F.nullif(license_names, F.lit("")).alias("licenses"),
        F.coalesce(*categories).alias("category"),
        F.array_max(matches["containment"]).alias("containment"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and whether it passes the current policy."""
    metrics = compute_document_quality(
        spark, table(spark, data_dir, "documents"), data_dir
    )
    return quality_rules.apply_policy(metrics).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality_rules.BASE_POLICY.keeps()).alias("base_failed"),
        *("kept", "failed_bits", "failed_rules", "policy_version"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95."""
    return embedding_groups(table(spark, data_dir, "embeddings"), min_cosine=0.95)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 13 or more words seen in an earlier document and hash the remaining text."""
    deduped = remove_repeated_spans(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped.withColumn("words", split_words("text")).select(
        "doc_id",
        (F.size("words") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("words", " "), 256).alias("kept_sha256"),
    )
