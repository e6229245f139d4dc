"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage reads the previous stage's output. Intermediate results are materialized as Parquet on shared storage,
so losing an executor requires recomputing at most part of one stage.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from cardlens.llm.decontamination import Benchmark, decontaminate
from cardlens.llm.language_id import fit_languages
from cardlens.llm.packing import assemble_sequences, pack
from cardlens.llm.queries import (
    DOCUMENT_SCANNER,
    SEQUENCE_TOKENS,
    document_pieces,
    read_table,
)
from cardlens.llm.simhash import drop_near_duplicates
from cardlens.runtime import new_scratch_path, repartition_if_needed


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages learned from the labelled documents."""
    docs = repartition_if_needed(docs)
    return fit_languages(docs).keep_recognised(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance <= 3), keeping the smallest ID in each connected component."""
    return drop_near_duplicates(repartition_if_needed(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with any item in the ``benchmark`` table under ``sf_dir``."""
    return decontaminate(
        repartition_if_needed(docs), Benchmark(read_table(spark, sf_dir, "benchmark"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact likely live credentials. No documents are dropped, and widely copied example values are preserved."""
    return DOCUMENT_SCANNER.redact(repartition_if_needed(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a packed sequence."""
    return pack(document_pieces(repartition_if_needed(docs)), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table under ``sf_dir`` and return the packed chunks."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    assemble_sequences(run(spark, args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
