"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes a SparkSession, the previous stage's output and the input data directory.
All stages except the last preserve the input columns.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import bpe
from larder.llm.jaccard_join import drop_near_duplicates
from larder.llm.mixing import interleave_sources, temperature_weights
from larder.llm.quality_rules import drop_rejected
from larder.llm.queries import compute_document_quality, load_tokenizer_model
from larder.llm.substring_dedup import deduplicate_passages
from larder.queries.inputs import table
from larder.sources.scratch import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects, such as null and empty texts."""
    return drop_rejected(docs, compute_document_quality(spark, docs, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the first document in each group of exact or near duplicates."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents left with no words."""
    deduplicated_df = deduplicate_passages(docs, min_words=13)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same row count, in training order, weighting each source by sqrt(size)."""
    return interleave_sources(docs, temperature_weights(docs))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`. Null text produces no tokens."""
    encoded_df = bpe.encode(docs, load_tokenizer_model()).drop("text")
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("mix_sources", mix_to_weights),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each output to shared scratch storage."""
    docs = table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark)
    for name, stage_fn in STAGES:
        stage_fn(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenised training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the token ids")
    args = parser.parse_args()
    with SparkSession.builder.appName("corpus pipeline").getOrCreate() as spark:
        run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
