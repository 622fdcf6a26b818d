"""Reports on list quality and vocabulary stability."""

from collections import Counter, defaultdict

import pytest

from seqframe.plans import applists, evaluation, monitoring
from tests.pyref import parse


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_score_by_list_quality(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    status = {r.apply_no: parse(r.app_name)[0] for r in applists.latest_app_list(spark, data_dir).collect()}
    want = Counter((r.model_version, status.get(r.apply_no, "no_list"))
                   for r in evaluation.oot_pairs(spark, data_dir).collect())
    rows = monitoring.score_by_list_quality(spark, data_dir).collect()
    assert {(r.model_version, r.list_status): r.pairs for r in rows} == want
    total = Counter()
    for r in rows:
        total[r.model_version] += r.positives
    assert total == {r.model_version: r.positives
                     for r in evaluation.evaluate_logged_scores(spark, data_dir).collect()}


def test_vocab_rank_stability(spark, sf001):
    counts = defaultdict(Counter)
    for r in applists.union_app_sources(spark, sf001).selectExpr(
            "app_name", "trunc(collected_at, 'month') month").where("month is not null").collect():
        counts[r.month].update(t for t in parse(r.app_name)[1] or [] if t is not None)
    months = sorted(counts)

    def vocab(month):
        top = sorted((t for t in counts[month] if counts[month][t] >= 5), key=lambda t: (-counts[month][t], t))
        return {t: i for i, t in enumerate(top[:35])}

    got = {r.month: r for r in monitoring.vocab_rank_stability(spark, sf001, 5, 40).collect()}
    assert sorted(got) == months[1:]
    for before, month in zip(months, months[1:]):
        old, new, r = vocab(before), vocab(month), got[month]
        kept = old.keys() & new.keys()
        assert (r.previous_month, r.kept, r.added, r.dropped) == (
            before, len(kept), len(new) - len(kept), len(old) - len(kept))
        if kept:
            assert r.mean_rank_shift == pytest.approx(sum(abs(old[t] - new[t]) for t in kept) / len(kept))
        n = sum(counts[month].values())
        assert r.tokens == n
        if n:
            assert r.stale_unk_share == pytest.approx(sum(c for t, c in counts[month].items() if t not in old) / n)
            assert r.own_unk_share == pytest.approx(sum(c for t, c in counts[month].items() if t not in new) / n)


def test_vocab_rank_stability_reads_token_lists_once(spark, sf001, monkeypatch):
    seen = spark.sparkContext.accumulator(0)
    lists = monitoring.stored_tokens(spark, sf001)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(monitoring, "stored_tokens", lambda *_: lists.mapInArrow(counted, lists.schema))
    monitoring.vocab_rank_stability(spark, sf001, 5, 40).collect()
    # Once for the months and once for their tokens.
    assert seen.value <= 2 * lists.count()


def test_sources_without_rows_are_reported(spark, sf0001, tmp_path):
    for name in ("applist_main", "applist_backfill", "applist_partner"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        (table.limit(0) if name == "applist_partner" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    for report in (applists.duplicate_app_lists, applists.sequence_length_profile):
        rows = {r.source: r.rows for r in report(spark, str(tmp_path)).collect()}
        assert rows["partner"] == 0 and rows["main"] > 0 and len(rows) == 3
