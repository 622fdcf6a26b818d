"""End-to-end checks of jobs against brute-force statements of their rules."""

import math
import os
import tempfile
from collections import Counter, defaultdict

import pytest
import yaml
from pyspark.sql import functions as F

from seqframe.plans import applists, approximate, evaluation, preprocess
from seqframe.sources.sinks import complete_run
from seqframe.sources.tables import read_app_sources
from tests.pyref import parse


def test_validate_matches_python(spark, data_root):
    data_dir = f"{data_root}/odd"
    got = sorted((r.source, r.apply_no, str(r.collected_at), r.status, r.n_tokens)
                 for r in applists.validate_app_lists(spark, data_dir).collect())
    want = []
    for r in read_app_sources(spark, data_dir, with_source=True).collect():
        status, tokens = parse(r.app_name)
        want.append((r.source, r.apply_no, str(r.collected_at), status,
                     None if tokens is None else len(tokens)))
    assert got == sorted(want)


def test_preprocess_outputs(spark, sf001):
    encoded = preprocess.preprocess_app_lists(spark, sf001)
    assert encoded.columns == ["apply_no", "collected_at", "app_name", "app_name_encoded"]
    for r in encoded.collect():
        if r.app_name is None:
            assert r.app_name_encoded is None
        else:
            assert len(r.app_name) == len(r.app_name_encoded)
    assert encoded.count() == applists.union_app_sources(spark, sf001).count()


def test_vocab_mapping_round_trip(spark, sf001):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    vocab = applists.build_app_vocab(spark, sf001, output_dir=base)
    rows = sorted((r.id, r.token) for r in vocab.collect())
    assert [i for i, _ in rows] == list(range(len(rows)))
    out = complete_run(spark, base).replace("file:", "")
    part = [f for f in os.listdir(out + "/vocab.yaml") if f.startswith("part-")]
    text = "".join(open(os.path.join(out, "vocab.yaml", f), encoding="utf-8").read() for f in sorted(part))
    mapping = yaml.safe_load(text)
    assert list(mapping.items()) == [(t, i) for i, t in rows]


def test_union_rejects_differing_columns(spark, sf0001):
    bad = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("applist_main", "applist_backfill", "applist_partner"):
        df = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "applist_partner":
            df = df.withColumn("extra", F.lit(1))
        df.write.parquet(f"{bad}/{name}.parquet")
    with pytest.raises(ValueError):
        applists.union_app_sources(spark, bad)


def test_scoring_inputs_one_row_per_application(spark, sf001):
    out = applists.scoring_inputs(spark, sf001).collect()
    keys = [r.apply_no for r in out]
    assert len(keys) == len(set(keys))
    assert all(len(r.input_ids) == 200 and len(r.attention_mask) == 200 for r in out)
    assert set(keys) == {r.apply_no for r in applists.union_app_sources(spark, sf001).collect()}


def test_approx_distinct_within_bound(spark, sf001):
    exact = defaultdict(set)
    for r in applists.parse_app_lists(spark, sf001).collect():
        month = r.collected_at.replace(day=1).date()
        exact[month].update(t for t in (r.tokens or []) if t is not None)
    for r in approximate.approx_distinct_apps(spark, sf001).collect():
        assert abs(r.approx_distinct - len(exact[r.month])) <= 0.02 * max(len(exact[r.month]), 1)


def test_approx_quantile_edges_rank_bound(spark, sf001):
    samples = defaultdict(list)
    for r in evaluation._score_samples(spark, sf001, "2026-03-01 00:00:00").collect():
        if r.sample == "expected":
            samples[r.model_version].append(r.prob)
    edges = defaultdict(dict)
    for r in approximate.approx_quantile_edges(spark, sf001).collect():
        edges[r.model_version][r.bin] = r.low
    for model, values in samples.items():
        n = len(values)
        for i in range(1, 10):
            e = edges[model][i]
            assert sum(v < e for v in values) <= (i / 10 + 0.001) * n
            assert sum(v <= e for v in values) >= (i / 10 - 0.001) * n


def test_approx_top_tokens_bounds(spark, sf001):
    exact = Counter()
    for r in applists.union_app_sources(spark, sf001).collect():
        exact.update(t for t in (parse(r.app_name)[1] or []) if t is not None)
    n = sum(exact.values())
    got = {r.token: r["count"] for r in approximate.approx_top_app_tokens(spark, sf001).collect()}
    assert len(got) == min(100, len(exact))
    c100 = sorted(exact.values(), reverse=True)[min(100, len(exact)) - 1]
    for token, count in got.items():
        assert abs(count - exact[token]) <= 0.001 * n
        assert exact[token] >= c100 - 0.002 * n
    for token, count in exact.items():
        if count > c100 + 0.002 * n:
            assert token in got


def test_length_psi_against_numpy(spark, sf001):
    import numpy as np
    exp, act = [], []
    for r in applists.parse_app_lists(spark, sf001).collect():
        if r.tokens is None:
            continue
        (exp if str(r.collected_at) < "2026-03-01" else act).append(len(r.tokens))
    edges = np.percentile(exp, np.linspace(0, 100, 11))
    edges[0], edges[-1] = -np.inf, np.inf
    inner = edges[1:-1]
    def shares(values):
        bins = np.array([np.sum(inner <= v) for v in values])
        return np.maximum(np.bincount(bins, minlength=10) / len(values), 1e-6)
    e, a = shares(exp), shares(act)
    want = float(np.sum((a - e) * np.log(a / e)))
    got = applists.sequence_length_psi(spark, sf001).collect()[0]
    assert got.expected_rows == len(exp) and got.actual_rows == len(act)
    assert math.isclose(got.psi, want, rel_tol=1e-9, abs_tol=1e-9)


def _python_lists(spark, data_dir):
    out = []
    for r in read_app_sources(spark, data_dir, with_source=True).collect():
        out.append((r.source, parse(r.app_name)[1]))
    return out


def test_top_tokens_and_vocab_match_python(spark, sf001):
    counts = Counter()
    for _, tokens in _python_lists(spark, sf001):
        counts.update(t for t in (tokens or []) if t is not None)
    specials = {"[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]"}
    ranked = sorted(((t, c) for t, c in counts.items() if c >= 50 and t not in specials),
                    key=lambda tc: (-tc[1], tc[0].encode("utf-8")))[:20 - 5]
    got = applists.top_app_tokens(spark, sf001, min_count=50, max_vocab_size=20).collect()
    assert [(r.token, r["count"], r.rank) for r in sorted(got, key=lambda r: r.rank)] == \
        [(t, c, i + 1) for i, (t, c) in enumerate(ranked)]
    vocab = {r.token: r.id for r in applists.app_vocab(spark, sf001, 50, 20).collect()}
    assert vocab == {**{t: i for i, t in enumerate(["[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]"])},
                     **{t: i + 5 for i, (t, _) in enumerate(ranked)}}


def test_profiles_match_python(spark, sf001):
    lists = _python_lists(spark, sf001)
    vocab = {r.token: r.id for r in applists.app_vocab(spark, sf001).collect()}
    profile = {r.source: r for r in applists.sequence_length_profile(spark, sf001).collect()}
    coverage = {r.source: r for r in applists.vocab_coverage_by_source(spark, sf001).collect()}
    for source in ("main", "backfill", "partner"):
        mine = [tokens for s, tokens in lists if s == source]
        lengths = [len(t) for t in mine if t is not None]
        p = profile[source]
        assert (p.rows, p.null_lists, p.empty_lists, p.max_len, p.truncated) == (
            len(mine), sum(t is None for t in mine), sum(n == 0 for n in lengths),
            max(lengths), sum(n > 198 for n in lengths))
        assert math.isclose(p.mean_len, sum(lengths) / len(lengths))
        ids = [vocab.get(t, 1) if t is not None else 1 for tokens in mine if tokens for t in tokens]
        c = coverage[source]
        assert (c.rows, c.tokens, c.unk_tokens) == (len(mine), len(ids), sum(i == 1 for i in ids))


def test_vocab_drift_statuses(spark, sf001):
    saved = {r.token: r.id for r in spark.read.parquet(f"{sf001}/saved_vocab.parquet").collect()}
    new = {r.token: r.id for r in applists.app_vocab(spark, sf001).collect()}
    got = {r.token: (r.saved_id, r.new_id, r.status) for r in applists.vocab_drift(spark, sf001).collect()}
    assert set(got) == set(saved) | set(new)
    for token, (s_id, n_id, status) in got.items():
        assert (s_id, n_id) == (saved.get(token), new.get(token))
        assert status == ("kept" if token in saved and token in new else
                          "added" if token in new else "dropped")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_jobs_match_python(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    main = spark.read.parquet(f"{data_dir}/applist_main.parquet").collect()
    for job, descending in ((applists.parse_app_lists, True),
                            (applists.parse_app_lists_ascending, False)):
        rows = job(spark, data_dir).collect()
        got = sorted(repr((r.apply_no, str(r.collected_at), r.tokens)) for r in rows)
        want = sorted(repr((r.apply_no, str(r.collected_at).replace("+00:00", ""),
                            parse(r.app_name, descending=descending)[1])) for r in main)
        assert got == want
