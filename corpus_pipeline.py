"""Five-stage pipeline that converts raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the input
table directory. All stages but the last preserve their input columns, regardless of name. The first stage drops null
and empty texts; later stages treat them as empty when run standalone. The second stage deduplicates repeated rows.
Null ids are kept, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageledger.folders import Folder, ManagedFolder
from pageledger.llm.decontamination import drop_contaminated
from pageledger.llm.documents import unique_column_name
from pageledger.llm.fertility import drop_low_quality
from pageledger.llm.queries import pack_documents, read_table
from pageledger.llm.secret_scan import redact_secrets
from pageledger.llm.simhash import drop_near_duplicates
from pageledger.plans.scratch import create_app_scratch_dir
from pageledger.session import build_session

_SUCCESS_MARKER = ".done"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_low_quality(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in passages that match the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with placeholders and update ``n_chars`` for changed documents. No rows are dropped."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    hash_col = unique_column_name(docs)
    n_chars = F.when(F.xxhash64("text") == F.col(hash_col), F.col("n_chars")).otherwise(
        F.length("text")
    )
    return (
        redact_secrets(docs.withColumn(hash_col, F.xxhash64("text")))
        .withColumn("n_chars", n_chars)
        .drop(hash_col)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ids and position in the source document."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_class),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scans", redact_credentials),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table, saving each output as Parquet, and return the final output.

    Each stage writes a new directory under ``output_folder``, then a success marker next to it. Rerunning with the
    same output folder resumes after the last completed stage. Outputs are keyed by their input path, so a different
    input starts from scratch and rerunning a stage invalidates all downstream stages. Without an output folder,
    the outputs are kept only for the lifetime of the application.
    """
    output_dir = Folder(spark, output_folder or create_app_scratch_dir(spark, "corpus"))
    docs = read_table(spark, sf_dir)
    input_path = sf_dir
    for name, stage in STAGES:
        label = f"{name}-{hashlib.sha256(str(input_path).encode()).hexdigest()[:12]}"
        markers = [
            entry
            for entry in output_dir.names()
            if entry.startswith(f"{label}-") and entry.endswith(_SUCCESS_MARKER)
        ]
        if markers:
            stage_dir = output_dir / markers[0].removesuffix(_SUCCESS_MARKER)
        else:
            stage_dir = ManagedFolder(output_dir, label)
            stage(spark, docs, sf_dir).write.mode("append").parquet(stage_dir.uri)
            output_dir.mark(stage_dir.uri.rpartition("/")[2] + _SUCCESS_MARKER)
        docs = spark.read.parquet(stage_dir.uri)
        input_path = stage_dir.uri
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "input_folder", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_folder", help="gets one folder per stage; name it again to resume"
    )
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.input_folder, args.output_folder)


if __name__ == "__main__":
    main()
