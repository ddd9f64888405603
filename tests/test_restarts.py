"""Interrupted writes, changed inputs and labels without variation."""

from __future__ import annotations

import pytest
from emocascade.plans import featurize
from emocascade.streaming import scorer


def test_a_restarted_stream_keeps_its_model(spark, small_dir, odd_dir, work_dir):
    first = scorer.frozen_model(spark, small_dir, work_dir)[2]
    again = scorer.frozen_model(spark, odd_dir, work_dir)[2]
    assert first.count() == again.count() and first.exceptAll(again).count() == 0


def test_tokenising_moves_no_text(spark, small_dir):
    for job in (featurize.tokenize_corpus, featurize.corpus_ngrams, featurize.complete_ngrams):
        assert "Exchange" not in job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()


def streamed_prompts(spark, tables_dir: str, out_dir: str) -> set[int]:
    found = scorer.run_stream(spark, scorer.prompt_stream(spark, tables_dir), lambda prompts: prompts, out_dir)
    return {r["prompt_id"] for r in found.collect()}


def test_a_stream_reads_prompts_stored_as_a_folder_of_files(spark, work_dir):
    # The prompts are made up for the test.
    made = spark.range(6).selectExpr("id AS prompt_id", "0L AS session_id", "'hi' AS text", "now() AS typed_at", "now() AS received_at")
    made.where("prompt_id < 4").repartition(2).write.parquet(f"{work_dir}/prompts.parquet")
    assert streamed_prompts(spark, work_dir, f"{work_dir}/out") == {0, 1, 2, 3}
    made.where("prompt_id >= 3").write.mode("append").parquet(f"{work_dir}/prompts.parquet")
    assert streamed_prompts(spark, work_dir, f"{work_dir}/out") == {0, 1, 2, 3, 4, 5}
