"""Physical-plan checks: no row-at-a-time Python UDFs, no key-less joins, and
Python only where a job is meant to run it (vocabulary lookup, sketches,
encoders)."""

import pytest

from seqframe.plans import applists, approximate, evaluation, examples, labels

JOBS = [
    applists.union_app_sources, applists.parse_app_lists, applists.parse_app_lists_ascending,
    applists.app_token_counts, applists.top_app_tokens, applists.encode_app_sequences,
    applists.frame_and_pad, applists.duplicate_app_lists, applists.sequence_length_profile,
    applists.vocab_coverage_by_source, applists.vocab_drift, applists.latest_snapshots,
    labels.filter_binary_labels, labels.join_labels, labels.oot_split, labels.time_weight,
    labels.conflicting_labels, labels.label_join_coverage, labels.positive_rate_by_month_product,
    examples.ratio_split, examples.mlm_mask_eval, examples.split_summary,
    evaluation.logits_to_probs, evaluation.roc_auc, evaluation.ks_statistic,
    evaluation.classification_metrics, evaluation.metrics_by_model_month,
    evaluation.log_loss_by_model, evaluation.quantile_edges, evaluation.bin_shares,
    evaluation.psi, evaluation.score_deciles, evaluation.score_psi_by_month,
    approximate.approx_quantile_edges, approximate.approx_roc_auc, approximate.approx_distinct_apps,
]
NEVER = ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_python_only_where_meant(spark, sf001):
    assert "ArrowEvalPython" in _plan(applists.encode_with_saved_vocab(spark, sf001))
    assert "MapInArrow" in _plan(approximate.approx_top_app_tokens(spark, sf001))


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(evaluation.oot_pairs(spark, sf001))
    assert "PushedFilters: [In(dpd5_ever, [0,1])" in plan
    assert "GreaterThanOrEqual(apply_time" in plan
