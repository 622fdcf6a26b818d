"""Each job with a DuckDB statement returns the same rows as that statement."""

import pytest

from seqframe.plans import applists, evaluation, labels
from tests.compare import assert_same, duck

CASES = [
    (applists.union_app_sources, applists.UNION_APP_SOURCES_SQL),
    (applists.latest_snapshots, applists.LATEST_APP_LIST_SQL),
    (applists.duplicate_app_lists, applists.DUPLICATE_APP_LISTS_SQL),
    (labels.filter_binary_labels, labels.FILTER_BINARY_LABELS_SQL),
    (labels.join_labels, labels.JOIN_LABELS_SQL),
    (labels.oot_split, labels.OOT_SPLIT_SQL),
    (labels.time_weight, labels.TIME_WEIGHT_SQL),
    (labels.conflicting_labels, labels.CONFLICTING_LABELS_SQL),
    (labels.label_join_coverage, labels.LABEL_JOIN_COVERAGE_SQL),
    (labels.positive_rate_by_month_product, labels.POSITIVE_RATE_BY_MONTH_PRODUCT_SQL),
    (evaluation.logits_to_probs, evaluation.LOGITS_TO_PROBS_SQL),
    (evaluation.evaluate_logged_scores, evaluation.EVALUATE_LOGGED_SCORES_SQL),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    (evaluation.ks_statistic, evaluation.KS_STATISTIC_SQL),
    (evaluation.select_best_model, evaluation.SELECT_BEST_MODEL_SQL),
    (evaluation.metrics_by_model_month, evaluation.METRICS_BY_MODEL_MONTH_SQL),
    (evaluation.classification_metrics, evaluation.CLASSIFICATION_METRICS_SQL),
    (evaluation.log_loss_by_model, evaluation.LOG_LOSS_BY_MODEL_SQL),
    (evaluation.quantile_edges, evaluation.QUANTILE_EDGES_SQL),
    (evaluation.bin_shares, evaluation.BIN_SHARES_SQL),
    (evaluation.psi, evaluation.PSI_SQL),
    (evaluation.score_deciles, evaluation.SCORE_DECILES_SQL),
    (evaluation.score_psi_by_month, evaluation.SCORE_PSI_BY_MONTH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)
