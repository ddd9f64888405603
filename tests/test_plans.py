"""Plan shape of the default scoring and featurising paths."""

from __future__ import annotations

from emocascade.plans import featurize, scoring


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_has_no_python_udf_and_no_single_partition_window(spark, small_dir):
    plan = physical(scoring.text_to_emoji(spark, small_dir))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "SinglePartition" not in plan


def test_term_counts_need_no_exchange_after_the_text_shuffle(spark, small_dir):
    plan = physical(featurize.term_frequency(spark, small_dir))
    # One exchange: the raw text by doc_id. Each document's terms are counted where it lies.
    assert plan.count("Exchange") == 1


def test_no_task_gathers_the_terms_of_many_documents(spark, small_dir):
    plan = physical(featurize.term_frequency(spark, small_dir))
    assert "Aggregate" not in plan
    # A fixed number of partitions is not put together by size.
    assert "REPARTITION_BY_NUM" in plan


def broadcast_subtrees(plan: str) -> list[str]:
    """The text of every subtree rooted at a BroadcastExchange."""
    lines = plan.splitlines()
    out = []
    for i, line in enumerate(lines):
        pos = line.find("BroadcastExchange")
        if pos < 0:
            continue
        sub = [line]
        for deeper in lines[i + 1:]:
            stripped = len(deeper) - len(deeper.lstrip(" :|+-"))
            if stripped <= pos:
                break
            sub.append(deeper)
        out.append("\n".join(sub))
    return out


def test_document_terms_are_never_broadcast(spark, small_dir):
    plan = physical(scoring.score_vectors(spark, small_dir))
    subtrees = broadcast_subtrees(plan)
    assert subtrees, "the model-term table should be broadcast at this size"
    assert not any("Generate" in sub for sub in subtrees)
