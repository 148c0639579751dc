"""Score documents for toxicity with a recurrent neural network trained on a bounded sample of labelled documents."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, takewhile
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import toxicity_model
from tillhouse.llm.arrays import slice_by_bytes
from tillhouse.llm.frames import (
    null_to_empty,
    stash_columns,
    restore_columns,
    working_tables,
)
from tillhouse.llm.toxicity_model import ToxicityModel, TrainingConfig
from tillhouse.operators.keyed import aggregate_by_key

THRESHOLD = 0.5

_SLICE_BYTES = 4 << 20


def train(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 3000,
    bytes_per_label: int = 8 << 20,
    training: TrainingConfig | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train a model on the documents whose `toxic` value in `labels` is 0 or 1.

    Samples at most `rows_per_label` untruncated texts and `bytes_per_label` bytes per label. Sampling is hash-based,
    so it does not depend on partitioning. Rows with a null ID or label are ignored, duplicate rows count once, and an
    ID with conflicting labels is treated as toxic. Training runs in a single task, which returns only the model.
    """
    valid_df = labels.select(F.col(key).alias("id"), F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    resolved_labels_df = aggregate_by_key(
        valid_df, ["id"], F.max("toxic").alias("label")
    )
    texts_df = documents.select(
        key, F.xxhash64(key, null_to_empty(text)), null_to_empty(text)
    ).toDF("id", "draw", "text")
    sizes_df = texts_df.select(
        "id", "draw", F.octet_length("text").alias("size")
    ).filter(F.col("size") <= bytes_per_label)
    label_by_hash = {}
    with working_tables(documents.sparkSession) as tables:
        labelled_df = tables.write(sizes_df.distinct().join(resolved_labels_df, "id"))
        for label in (0, 1):
            rows = (
                labelled_df.filter(F.col("label") == label)
                .orderBy("draw")
                .take(rows_per_label)
            )
            byte_totals = list(
                takewhile(
                    lambda total: total <= bytes_per_label,
                    accumulate(row.size for row in rows),
                )
            )
            label_by_hash |= {row.draw: label for row in rows[: len(byte_totals)]}

    fit = partial(_fit_partition, training or TrainingConfig())
    if not label_by_hash:
        return ToxicityModel.from_bytes(next(fit([]))["model"][0].as_py())
    sample_keys_df = documents.sparkSession.createDataFrame(
        pa.table({"draw": [*label_by_hash], "label": [*label_by_hash.values()]})
    )
    sample_df = (
        texts_df.join(F.broadcast(sample_keys_df), "draw")
        .select("draw", "label", "text")
        .distinct()
    )
    ((model_bytes,),) = (
        sample_df.repartition(1).mapInArrow(fit, "model binary").collect()
    )
    return ToxicityModel.from_bytes(model_bytes)


def _fit_partition(
    training: TrainingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sample = sorted(
        (row for batch in batches for row in batch.to_pylist()), key=itemgetter("draw")
    )
    texts = pa.array([row["text"] for row in sample], pa.string())
    labels = [row["label"] for row in sample]
    yield pa.record_batch(
        {
            "model": [
                toxicity_model.fit(
                    texts, np.array(labels, np.int64), training
                ).to_bytes()
            ]
        }
    )


def score(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least 0.5) in a single pass without a shuffle.

    All overlapping windows are scored regardless of text length, and the text is the only model input. Texts that are
    null, empty or contain no words get the score of an empty window.
    """
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = ToxicityModel(*broadcast_weights.value)
        for texts in batches:
            yield from (
                pa.array(local_model.scores(texts[rows]))
                for rows in slice_by_bytes(texts, _SLICE_BYTES)
            )

    # Marked nondeterministic only to stop the optimiser from evaluating the UDF again for a downstream filter.
    scored_df = stash_columns(documents, score=score_texts.asNondeterministic()(text))
    return restore_columns(
        scored_df,
        documents,
        score=F.col("score"),
        predicted=(F.col("score") >= THRESHOLD).cast("int"),
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Drop documents that `score` predicts to be toxic, returning only the original columns."""
    return restore_columns(
        score(stash_columns(documents, text=F.col(text)), model).filter(
            F.col("predicted") == 0
        ),
        documents,
    )
