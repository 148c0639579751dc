"""Test that the pipeline applies its stages in sequence. The credential in the edge-case corpus is fake."""

import re
import struct
from itertools import pairwise

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_input_order,
    random_text,
)
from tests.support import frame
from tillhouse.llm import bpe, stages


def _write_corpus(spark, output_dir, rows: list[tuple]) -> str:
    documents(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    frame(spark, "doc_id bigint, toxic int", (None, 1), (1, None)).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    benchmark_df = frame(
        spark, "item_id bigint, text string", (1, random_text(9, 12)), (2, None)
    )
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


def test_each_stage_receives_previous_stage_output(spark, medium_extract):
    stage_inputs = []

    def capture_input(stage: stages.Stage) -> stages.Stage:
        def run(spark, docs, data_dir):
            stage_inputs.append(
                (docs.dtypes, dict(docs.select("doc_id", "text").collect()))
            )
            return stage(spark, docs, data_dir)

        return run

    wrapped_stages = [
        (name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES
    ]
    result_df = stages.run_stages(spark, medium_extract, wrapped_stages)
    schemas, texts = zip(*stage_inputs, strict=True)
    assert all(schema == schemas[0] for schema in schemas)
    assert all(after.items() < before.items() for before, after in pairwise(texts[:4]))
    assert (
        texts[3].keys()
        == texts[4].keys()
        == {row.doc_id for row in result_df.collect()}
    )
    before, after = (" ".join(stage_texts.values()) for stage_texts in texts[3:])
    assert (
        re.search("[0-9a-f]{24}", before)
        and not re.search("[0-9a-f]{24}", after)
        and "<SECRET>" in after
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_handles_edge_case_and_empty_corpora(spark, tmp_path, is_empty):
    retained_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, random_text(2, 50)),
        (21, "password=made-up-value"),
        (None, random_text(1, 20_000)),
    ]
    dropped_rows = [
        (20, random_text(2, 50)),
        (22, random_text(2, 51)),
        (23, f"so {random_text(9, 10)}"),
    ]
    data_dir = _write_corpus(
        spark, tmp_path, [] if is_empty else retained_rows + dropped_rows
    )
    actual = collect_in_input_order(corpus_pipeline.run(spark, data_dir))
    actual.sort(key=lambda row: (row["doc_id"] is None, row["doc_id"]))

    tokenizer = Tokenizer.from_file(bpe.default_tokenizer_path())
    for row, (doc_id, text) in zip(
        actual, [] if is_empty else retained_rows, strict=True
    ):
        expected_ids = tokenizer.encode(
            (text or "").replace("made-up-value", "<SECRET>"), add_special_tokens=False
        ).ids
        assert (row["doc_id"], row["token_ids"]) == (
            doc_id,
            struct.pack(f"<{len(expected_ids)}I", *expected_ids),
        )
