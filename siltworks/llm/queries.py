"""Entry points that take ``(spark, data_dir)`` and run each operator with production settings.

``data_dir`` contains the Parquet tables ``documents``, ``embeddings``, ``pages`` and
``conversations``. The vocabulary is loaded from the directory set in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.llm.bpe import BytePairEncoder
from siltworks.llm.chat import build_participant_examples
from siltworks.llm.embedding_dedup import find_duplicate_vectors
from siltworks.llm.html_text import extract_main_text
from siltworks.llm.licenses import scan_licenses
from siltworks.llm.line_dedup import dedup_lines
from siltworks.llm.minhash import MinHash, find_duplicate_groups
from siltworks.llm.mixing import Mixture, plan_copies
from siltworks.llm.packing import pack_sequences
from siltworks.llm.quality import quality_report
from siltworks.llm.token_counts import count_tokens
from siltworks.sources.raw import table_path

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
CONTEXT_TOKENS = 2048
MIXTURE = Mixture(weights=(5, 2, 1), volume=1.0, max_repeats=3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_production_encoder(tokenizer_dir: str | None = None) -> BytePairEncoder:
    return BytePairEncoder(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from every participant's perspective, with its training spans."""
    return build_participant_examples(read_table(spark, data_dir, "conversations"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using MinHash over two-word shingles."""
    return find_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), load_production_encoder()
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, along with its source's size and target."""
    plan_df = plan_copies(read_table(spark, data_dir, "documents"), MIXTURE)
    sampled_size = (F.col("size") * F.col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_size, "copies"
    )


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into training sequences and return each chunk's placement, checksum and ids."""
    chunks = pack_sequences(docs, load_production_encoder(), END_OF_DOCUMENT_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's checksum and placement in the training sequences."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group."""
    return find_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_template_blocks")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses by name (``base_labels``) or also by template (``labels``).

    ``score`` is 1 if a license is mentioned by name, otherwise the highest template containment,
    or 0 if no license is detected.
    """

    def join_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    n_mentions = F.size("mentions").cast("long")
    mention_labels = F.col("mentions.label")
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        n_mentions.alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        join_labels(mention_labels).alias("base_labels"),
        join_labels(F.concat(mention_labels, F.col("matches.label"))).alias("labels"),
        F.greatest(
            (n_mentions > 0).cast("double"), F.array_max("matches.containment")
        ).alias("score"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules."""
    return quality_report(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across all documents, keeping the first occurrence in the corpus."""
    deduped_df = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduped_df.withColumn("n_removed", F.size("removed_lines").cast("long"))
