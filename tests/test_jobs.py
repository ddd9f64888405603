"""Laws of the jobs over the smallest tables: restarts, resumes, reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from emocascade.plans import featurize, labels
from emocascade.streaming import scorer


def as_dict(df, key, value):
    return {tuple(r[k] for k in key): r[value] for r in df.collect()}


def test_stream_equals_batch_and_survives_a_restart(spark, small_dir, work_dir):
    first = scorer.stream_text_to_emoji(spark, small_dir, out_dir=work_dir)
    again = scorer.stream_text_to_emoji(spark, small_dir, out_dir=work_dir)
    batch = scorer.batch_text_to_emoji(spark, small_dir)
    got = sorted(first.collect())
    assert got == sorted(again.collect())
    assert got == sorted(batch.collect())
    assert first.count() == first.select("prompt_id").distinct().count()


def test_stream_skips_exit_prompts_and_repeated_deliveries(spark, odd_dir, work_dir):
    out = scorer.stream_text_to_emoji(spark, odd_dir, out_dir=work_dir)
    prompts = spark.read.parquet(f"{odd_dir}/prompts.parquet")
    exits = prompts.where(F.lower(F.trim(F.coalesce("text", F.lit("")))) == "exit").select("prompt_id").distinct()
    assert out.join(exits, "prompt_id").count() == 0
    assert out.count() == out.select("prompt_id").distinct().count()
    assert out.count() == prompts.select("prompt_id").distinct().count() - exits.count()


def test_rerun_overwrites_written_triples(spark, small_dir, work_dir):
    a = featurize.write_feature_triples(spark, small_dir, work_dir).count()
    b = featurize.write_feature_triples(spark, small_dir, work_dir).count()
    assert a == b == featurize.tfidf_corpus(spark, small_dir).count()


def test_roundtrips_are_lossless(spark, small_dir, work_dir):
    vec = featurize.vectorizer_roundtrip(spark, small_dir, f"{work_dir}/v")
    fitted = featurize.inverse_document_frequency(spark, small_dir)
    assert vec.where(F.col("term") == "").count() == 1
    assert vec.select("term", "df", "idf").exceptAll(fitted).count() == 0
    assert fitted.exceptAll(vec.select("term", "df", "idf")).count() == 0
    model = labels.model_roundtrip(spark, small_dir, out_dir=f"{work_dir}/m")
    saved = spark.read.parquet(f"{small_dir}/model_weights.parquet").where("version = 'v2'").select(
        "label", "term", "weight").distinct()
    assert model.select("label", "term", "weight").exceptAll(saved).count() == 0
    assert saved.count() == model.count()


def test_assembled_rows_match_triples(spark, small_dir, work_dir):
    m = featurize.assemble_feature_matrix(spark, small_dir, work_dir)
    assert m.count() == spark.read.parquet(f"{small_dir}/annotations.parquet").count()
    assert m.select("size").distinct().count() == 1
    assert m.where(F.expr("indices != array_sort(indices)")).count() == 0
    assert m.select(F.sum(F.size("indices"))).first()[0] == featurize.tfidf_corpus(spark, small_dir).count()


def test_saturated_stage2_loss_fails(spark):
    from emocascade.functions.labels import EMOJI, SCORED_EMOTIONS
    from emocascade.operators.head import DenseHead
    from emocascade.plans.evaluation import split_losses

    huge = DenseHead(SCORED_EMOTIONS, EMOJI, tuple(tuple(1e6 for _ in EMOJI) for _ in SCORED_EMOTIONS),
                     tuple(0.0 for _ in EMOJI))
    rows = spark.createDataFrame([(1, [1.0] * 28, [0] * 10)], "doc_id bigint, x array<double>, y array<int>")
    splits = spark.createDataFrame([(e, 1, 0, "train") for e in EMOJI], "emoji string, doc_id bigint, y int, split string")
    with pytest.raises(Exception, match="not finite"):
        split_losses(huge, rows, splits).collect()


def test_ingest_statuses(spark, odd_dir, work_dir):
    docs = labels.ingest_labelled_corpus(spark, odd_dir, work_dir)
    ann = spark.read.parquet(f"{odd_dir}/annotations.parquet")
    assert docs.count() == ann.count()
    counts = dict(spark.read.parquet(f"{work_dir}/status_counts").collect())
    assert sum(counts.values()) == ann.count()
    assert spark.read.parquet(f"{work_dir}/quarantine").count() == ann.count() - counts.get("ok", 0)
