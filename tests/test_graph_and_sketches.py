"""Graph, sketch, sampling and clustering reports against brute-force versions."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from repo_activity.operators import approximate, graph
from repo_activity.plans import catalog
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def events_pd():
    return pd.read_parquet(f"{data_dir('sf0.01')}/repo_events.parquet")


def test_components_match_union_find(spark, events_pd):
    got = {r.repo: r.component for r in catalog.repo_actor_components(spark, data_dir("sf0.01")).collect()}
    pairs = events_pd.dropna(subset=["repo", "actor"])[["repo", "actor"]].drop_duplicates()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for repo, actor in pairs.itertuples(index=False):
        parent[find(("r", repo))] = find(("a", actor))
    members = defaultdict(list)
    for repo in pairs["repo"].unique():
        members[find(("r", repo))].append(repo)
    want = {}
    for repos in members.values():
        smallest = min(repos, key=lambda s: s.encode("utf-8"))
        for repo in repos:
            want[repo] = smallest
    assert got == want


def test_components_chain(spark):
    from repo_activity.sources.schema import REPO_EVENTS

    rows = [("1", None, "r1", "a", None, None, None, None, None, pd.Timestamp("2026-01-01"), 1),
            ("2", None, "r2", "a", None, None, None, None, None, pd.Timestamp("2026-01-01"), 1),
            ("3", None, "r2", "b", None, None, None, None, None, pd.Timestamp("2026-01-01"), 1),
            ("4", None, "r3", "b", None, None, None, None, None, pd.Timestamp("2026-01-01"), 1),
            ("5", None, "r4", "c", None, None, None, None, None, pd.Timestamp("2026-01-01"), 1)]
    df = spark.createDataFrame([tuple(x.to_pydatetime() if isinstance(x, pd.Timestamp) else x for x in r)
                                for r in rows], REPO_EVENTS)
    got = {r.repo: r.component for r in graph.repo_actor_components(df).collect()}
    assert got == {"r1": "r1", "r2": "r1", "r3": "r1", "r4": "r4"}


def test_rank_matches_power_iteration(spark, events_pd):
    got = {r.repo: r.rank for r in catalog.repo_rank(spark, data_dir("sf0.01")).collect()}
    ev = events_pd.dropna(subset=["repo", "actor"])
    ev = ev[~ev["actor"].str.endswith("[bot]")]
    pairs = ev[["repo", "actor"]].drop_duplicates()
    repos = sorted(pairs["repo"].unique())
    index = {r: i for i, r in enumerate(repos)}
    n = len(repos)
    w = np.zeros((n, n))
    for _, group in pairs.groupby("actor"):
        ids = [index[r] for r in group["repo"]]
        for a in ids:
            for b in ids:
                if a != b:
                    w[a, b] += 1
    total = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        share = np.where(total > 0, r / np.where(total > 0, total, 1), 0.0)
        dangling = r[total == 0].sum()
        new = 0.15 / n + 0.85 * (share @ w + dangling / n)
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    assert set(got) == set(repos)
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-9)
    for repo in repos:
        assert math.isclose(got[repo], r[index[repo]], abs_tol=1e-9)


def test_approx_distinct_actors_within_five_percent(spark, events_pd):
    got = {r.repo: r.actors_estimate for r in catalog.approx_distinct_actors(spark, data_dir("sf0.01")).collect()}
    exact = events_pd.dropna(subset=["repo", "actor"]).groupby("repo")["actor"].nunique()
    assert set(got) == set(exact.index)
    for repo, n in exact.items():
        assert abs(got[repo] - n) <= 0.05 * n


def test_approx_lag_quantiles_rank_error(spark, events_pd):
    got = {r.org: r for r in catalog.approx_lag_quantiles(spark, data_dir("sf0.01")).collect()}
    ev = events_pd.dropna(subset=["org", "created_at"])
    lags = ((ev["inserted_at"] - ev["created_at"]).dt.total_seconds())
    for org, values in lags.groupby(ev["org"]):
        v = np.sort(values.to_numpy())
        row = got[org]
        assert row.rows == len(v)
        for p, q in ((0.5, row.p50_lag), (0.95, row.p95_lag)):
            assert np.isclose(v, q).any()
            rank = np.searchsorted(v, q + 1e-9, side="right")
            assert abs(rank - math.ceil(p * len(v))) <= 0.01 * len(v) + 1


def test_approx_top_repos_thresholds(spark, events_pd):
    got = {r.repo: r.count_estimate for r in catalog.approx_top_repos(spark, data_dir("sf0.01")).collect()}
    n = len(events_pd)
    counts = events_pd["repo"].value_counts(dropna=False)
    for repo, c in counts.items():
        key = None if (isinstance(repo, float) and math.isnan(repo)) else repo
        if c >= 0.01 * n:
            assert key in got and abs(got[key] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert key not in got


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_sample_is_stratified_and_reproducible(spark, folder):
    events = catalog._events(spark, data_dir(folder))
    first = approximate.sample_events_by_type(events)
    again = approximate.sample_events_by_type(catalog._events(spark, data_dir(folder)))
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    sampled = {r.type: r["count"] for r in first.groupBy("type").count().collect()}
    for row in events.groupBy("type").count().collect():
        n = row["count"]
        k = sampled.get(row.type, 0)
        assert 0.01 * n - 3 * math.sqrt(0.01 * n) - 1 <= k <= 0.01 * n + 3 * math.sqrt(0.01 * n) + 1


def test_sample_ignores_how_files_are_split(spark):
    def sample():
        events = catalog._events(spark, data_dir("sf0.1"))
        return sorted(map(tuple, approximate.sample_events_by_type(events, seed=5).collect()), key=str)

    whole = sample()
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        assert sample() == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_clusters_cover_every_repository(spark, events_pd):
    rows = catalog.repo_activity_clusters(spark, data_dir("sf0.01")).collect()
    assert {r.repo for r in rows} == set(events_pd["repo"].dropna().unique())
    assert all(0 <= r.cluster < 6 and r.distance >= 0 for r in rows)
