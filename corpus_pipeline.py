"""From raw documents to packed training sequences, in five stages.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve their input columns, including any extra ones. IDs may be null or
duplicated, and every stage returns an empty table for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cabinreel.llm.decontamination import decontaminate
from cabinreel.llm.inputs import read_input
from cabinreel.llm.packing import build_sequences, pack_documents
from cabinreel.llm.quality import keep_good
from cabinreel.llm.secret_scan import BlobScanCache
from cabinreel.llm.simhash import drop_near_duplicates
from cabinreel.runtime.files import fingerprint_files
from cabinreel.runtime.lineage import written_copy
from cabinreel.runtime.session import build_session
from cabinreel.sources.warehouse import Warehouse


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and outlier documents, including all with null or empty text."""
    return keep_good(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return decontaminate(docs, read_input(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update `n_chars`. No rows are dropped."""
    return BlobScanCache(spark).redact(docs, "doc_id", length="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token a position in a sequence, returning one row per document chunk."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to the shared checkpoint directory."""
    docs = read_input(spark, sf_dir)
    for _, stage in STAGES:
        docs = written_copy(stage(spark, docs, sf_dir))
    return docs


def build_training_set(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run all stages, publish each table under `output_dir` and build the token ID sequences.

    A rerun on the same input files resumes after the last completed stage.
    """
    input_paths = (f"{sf_dir}/{table}.parquet" for table in ("documents", "benchmark"))
    warehouse = Warehouse(
        spark, output_dir, edition=fingerprint_files(spark, *input_paths)
    )
    tables = [read_input(spark, sf_dir)]
    for name, stage in STAGES:
        is_done = warehouse.has(name)
        stage_df = warehouse.read(name) if is_done else stage(spark, tables[-1], sf_dir)
        tables.append(warehouse.publish(name, stage_df))
    *_, docs, packing_plan = tables
    return warehouse.publish("sequences", build_sequences(packing_plan, docs))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for each stage's table and the sequences"
    )
    options = parser.parse_args()
    build_training_set(build_session(), options.input, options.output)
