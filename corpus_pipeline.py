"""Pipeline that converts raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the last
preserves the document schema.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from factward.llm.frames import materialize_result
from factward.llm.jaccard_join import drop_near_duplicates
from factward.llm.line_chunks import without_repeated_chunks
from factward.llm.mixing import mix_sources
from factward.llm.quality_rules import filter_by_quality
from factward.llm.queries import SOURCE_WEIGHTS, default_codec, read_documents
from factward.session import start_session
from factward.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null, empty or very short text."""
    return filter_by_quality(docs)


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines and recompute ``n_chars``. Documents that lose all their words are dropped."""
    return without_repeated_chunks(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Documents with no words never match."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Repeated documents keep their ``doc_id``."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as packed token ids and flag whether the round trip is lossless. Null text yields no tokens."""
    codec = default_codec(spark)
    tokenized_df = codec.round_trip(docs)
    lossless = col("decoded") == coalesce("text", lit(""))
    return tokenized_df.select(
        "doc_id",
        "lang",
        "source",
        codec.count(col("ids")).alias("n_tokens"),
        "ids",
        lossless.alias("lossless"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedupe_lines),
    ("near_duplicates", dedupe_documents),
    ("source_mix", mix),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output in the shared scratch directory."""

    def run_stages() -> DataFrame:
        docs = read_documents(spark, sf_dir)
        *upstream_stages, (_, final_stage) = STAGES
        for name, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return final_stage(spark, docs, sf_dir)

    return materialize_result(spark, "training-tokens", run_stages)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--to", required=True, help="new folder to write the token ids to"
    )
    args = parser.parse_args()
    run(start_session([f"{args.data}/documents.parquet"]), args.data).write.parquet(
        args.to
    )


if __name__ == "__main__":
    main()
