"""Pipeline stages that turn raw documents into token IDs for training.

Each stage takes the Spark session, the previous stage's output, and the corpus directory containing auxiliary tables.
Every stage except the last preserves its input columns.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe, decontamination, near_duplicates, secret_scan, toxicity
from tillhouse.llm.tables import read_table, read_training_labels
from tillhouse.session import IntermediateTables, scratch_folder, materialize_parquet

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train the classifier on labelled documents and drop those predicted toxic. Keep all if there are no labels."""
    return toxicity.drop_toxic(
        docs, toxicity.train(docs, read_training_labels(spark, data_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per cluster (five-word shingle Jaccard similarity >= 0.8) and all documents with no words."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials and update `n_chars`. Documents with no credentials or with null text are unchanged."""
    ledger = secret_scan.ScanLedger(spark, scratch_folder(spark, "ledger"))
    return secret_scan.mask_secrets(
        docs, ledger, length="n_chars" if "n_chars" in docs.columns else None
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`, and add the SHA-256 of the decoded text."""
    decoded_df = bpe.encode_and_decode(docs).drop("text")
    return decoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the named stages in order on the `documents` table, materializing each stage's output as Parquet."""
    *upstream_stages, (_, final_stage) = stages
    docs = source_df = read_table(spark, data_dir, "documents")
    with IntermediateTables(spark) as tables:
        for _, stage in upstream_stages:
            output_df = stage(spark, docs, data_dir)
            docs = (
                tables.write(output_df)
                if docs is source_df
                else tables.advance(docs, output_df)
            )
        return materialize_parquet(final_stage(spark, docs, data_dir))
