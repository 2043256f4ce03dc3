"""Physical plan shape: broadcasts where sizes are bounded, no Python UDFs, pushdown."""

from __future__ import annotations


from caselens.plans import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dictionary_join_is_broadcast(spark, sf001):
    plan = _plan(catalog.encode_tokens(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "TakeOrderedAndProject" in plan or "TopK" in plan or "Limit" in plan


def test_no_python_udfs(spark, sf001):
    for name in ["binary_features", "term_frequency", "score_documents", "log_loss",
                 "loss_gradient", "threshold_sweep", "document_lengths", "vocabulary_coverage"]:
        plan = _plan(getattr(catalog, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = catalog.word_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in plan


def test_narrow_scans_are_spread_and_wide_ones_left_alone(spark):
    from caselens.sources.corpus import spread_small_input
    target = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread_small_input(narrow).rdd.getNumPartitions() == target
    wide = spark.range(100).repartition(target + 3)
    assert spread_small_input(wide) is wide
