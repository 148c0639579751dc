"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, mask secrets and tokenize.

spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///tokens
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import stages
from tillhouse.session import build_session

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_dedup", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("secret_scan", stages.mask_secrets),
    ("bpe", stages.tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the corpus in `data_dir` and return the remaining documents, tokenized."""
    return stages.run_stages(spark, data_dir, STAGES)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into token ids for training."
    )
    parser.add_argument(
        "corpus", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
