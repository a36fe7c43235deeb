"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents.parquet``. Each stage consumes the previous stage's full output. All
stages except the last preserve their input columns, including extra ones, and every stage accepts
an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.llm.line_dedup import drop_repeated_lines
from siltworks.llm.minhash import drop_near_duplicates
from siltworks.llm.mixing import mix_documents
from siltworks.llm.quality import drop_low_quality
from siltworks.llm.queries import MIXTURE, pack_with_checksums, read_table
from siltworks.scratch import workspace
from siltworks.session import build_session


def quality_rules(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs_df)


def line_dedup(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first, and drop documents that lose all their words.

    Recomputes ``n_chars``. Null and empty texts are kept, and duplicate rows get identical results.
    """
    return drop_repeated_lines(docs_df).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def near_dedup(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and one copy of duplicate rows.

    Documents with no words or no id are never treated as near-duplicates.
    """
    return drop_near_duplicates(docs_df)


def mix_sources(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its mixture weight."""
    return mix_documents(docs_df, MIXTURE)


def packing(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Pack rows into sequences. Duplicates are packed separately; null text counts as empty."""
    return pack_with_checksums(docs_df)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    docs_df = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with workspace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs_df = scratch.spool(stage(spark, docs_df, sf_dir))
        return scratch.result(final_stage(spark, docs_df, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--master", help="such as local[8]; leave out under spark-submit"
    )
    args = parser.parse_args()
    run(build_session(args.master), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
