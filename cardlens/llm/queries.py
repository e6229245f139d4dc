"""Queries that run each corpus operator with its production settings on a full table in a data directory.

Long texts and token lists are replaced with counts and digests to keep results compact and easy to compare.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    crc32,
    every,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cardlens.llm import chat
from cardlens.llm.decontamination import Benchmark, find_contamination
from cardlens.llm.embedding_dedup import EmbeddingDeduplicator
from cardlens.llm.html_extraction import load_bundled_labels, fit_block_tree
from cardlens.llm.language_id import fit_languages
from cardlens.llm.lm_scoring import fit_masked_model
from cardlens.llm.packing import pack
from cardlens.llm.simhash import near_duplicate_groups
from cardlens.llm.tokens import load_byte_level_bpe, token_pieces
from cardlens.llm.url_filter import ALLOW, BLOCK, UrlRules
from cardlens.runtime import create_local_dataframe, repartition_if_needed

# URL filter rules for the crawl, as (host, path, verdict).
URL_POLICY = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet table ``table_name`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label neighbour count (cosine threshold 0.98), duplicate group and keep flag."""
    return EmbeddingDeduplicator().groups(read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = repartition_if_needed(read_table(spark, data_dir, "documents"))
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    return (
        fit_languages(docs.where(~is_held_out))
        .identify(docs)
        .select(
            "doc_id",
            is_held_out.alias("held_out"),
            col("language").alias("lang_pred"),
            "score",
            "rejected",
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``URL_POLICY`` rule that applies to each page. URLs with no matching rule are allowed."""
    rules = UrlRules.of(
        create_local_dataframe(
            spark, URL_POLICY, "host string, path string, verdict string"
        )
    )
    return rules.judge(read_table(spark, data_dir, "pages"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    benchmark = Benchmark(read_table(spark, data_dir, "benchmark"))
    return find_contamination(
        repartition_if_needed(read_table(spark, data_dir, "documents")), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood with a masked language model trained on all documents."""
    docs = repartition_if_needed(read_table(spark, data_dir, "documents"))
    return fit_masked_model(docs).score(docs)


def transcript_digests(events: DataFrame) -> DataFrame:
    """Compute digests of the turns and loss text parsed from each conversation's rendered transcript.

    Single-part conversations are hashed in the partition that renders them. SHA-256 digests of separate parts
    cannot be combined, so unlike rendering, this audit aggregates each multi-part conversation into one row.
    """

    def hash_if(condition: Column, text: Column) -> Column:
        return when(condition, sha2(text, 256)).otherwise(text)

    part = chat.part_of_turn()
    is_single_part = col("is_whole").eqNullSafe(True)
    part_summary_df = events.groupBy("conv_id").agg(
        F.min(part).alias("part"),
        ((F.min(part) == F.max(part)) & every(part.isNotNull())).alias("is_whole"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed_part = struct(
        col("part").isNull().alias("is_last"),
        "part",
        hash_if(is_single_part, array_join(lines, "")).alias("lines"),
        hash_if(is_single_part, col("loss")).alias("loss"),
    )
    return (
        chat.render_transcripts(chat.reconstruct_messages(events))
        .join(part_summary_df, ["conv_id", "part"], "left")
        .withColumn("turns", chat.read_turns(col("transcript")))
        .withColumn(
            "loss",
            array_join(chat.read_loss_texts(col("transcript"), col("loss_spans")), ""),
        )
        .groupBy("conv_id")
        .agg(
            F.max("is_whole").alias("is_whole"),
            sort_array(collect_list(parsed_part)).alias("parts"),
            F.sum(size("turns")).alias("n_turns"),
            F.sum(length("loss")).alias("loss_chars"),
            F.sum(length("transcript")).alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            hash_if(~is_single_part, array_join("parts.lines", "")).alias(
                "turns_sha256"
            ),
            "loss_chars",
            hash_if(~is_single_part, array_join("parts.loss", "")).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest ID in its near-duplicate group."""
    return near_duplicate_groups(
        repartition_if_needed(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces and add ``ids_crc32``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    encoding = load_byte_level_bpe(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return token_pieces(docs, encoding, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return each piece's token checksum and position."""
    pieces = document_pieces(
        repartition_if_needed(read_table(spark, data_dir, "documents")), tokenizer_dir
    )
    return pack(pieces.drop("ids"), SEQUENCE_TOKENS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, with one block per line."""
    tree = fit_block_tree(load_bundled_labels(spark))
    return tree.extract(
        repartition_if_needed(read_table(spark, data_dir, "pages"))
    ).withColumn("n_chars", length("text").cast("long"))
