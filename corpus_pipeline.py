"""From raw documents to packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_DIR corpus_pipeline.py INPUT_DIR OUTPUT_PATH

Each stage is checkpointed as Parquet in the shared directory and read back by the next, so losing
an executor recomputes at most the current stage. All stages accept empty input, and all but the
last preserve any extra document columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from balancete.llm.jobs import MIXTURE
from balancete.llm.line_dedup import drop_repeated_lines
from balancete.llm.mixing import mix_documents
from balancete.llm.packing import pack_sequences
from balancete.llm.quality_rules import filter_clean_documents
from balancete.llm.simhash import drop_near_duplicates
from balancete.session import Scratch, build_session, materialize, temporary_tables
from balancete.sources.tables import read_table


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop rejected documents, including null and empty ones."""
    return _update_char_count(filter_clean_documents(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines. Drop a document only if this removes all its words."""
    return _update_char_count(drop_repeated_lines(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words, preserving ids."""
    return mix_documents(docs, MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, assigning each word to exactly one sequence."""
    return pack_sequences(docs)


STAGES = [
    ("quality_rules", clean),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with Scratch(spark) as checkpoints:
        for stage in intermediate_stages:
            with temporary_tables(spark):
                docs = checkpoints.store(stage(spark, docs, sf_dir), replacing=docs)
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_path", help="where to write the sequences; must not exist yet"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.input_dir).write.parquet(arguments.output_path)
