"""Feed assembly, validation, flattening and the budget against the plain-Python
model, on the test tables and on hand-made page sequences."""

from __future__ import annotations

import datetime as dt
import functools
import json
from collections import Counter

import pandas as pd
import pytest

from repo_activity.operators import budget, events as ev, feed, work_items
from repo_activity.plans import catalog, ingest, recovery
from repo_activity.sources import event_table
from repo_activity.sources.schema import FEED_PAGES, FEED_RUNS
from tests import feed_model as model
from tests.conftest import data_dir, plan_text

FOLDERS = ["sf0.01", "sf0.1", "odd"]


@functools.lru_cache(maxsize=None)
def _cached(folder, table):
    df = pd.read_parquet(f"{data_dir(folder)}/{table}.parquet")
    records = df.astype(object).where(df.notna(), None).to_dict("records")
    for r in records:
        for k, v in r.items():
            if isinstance(v, pd.Timestamp):
                r[k] = v.tz_convert("UTC").tz_localize(None).to_pydatetime()
    return records


def _rows(folder, table):
    return [dict(r) for r in _cached(folder, table)]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return request.param


def test_classify_pages_matches_model(spark, folder):
    got = {(r.run_id, r.source_repo, r.attempt, r.page): r.outcome
           for r in catalog.classify_pages(spark, data_dir(folder)).collect()}
    want = {(p["run_id"], p["source_repo"], p["attempt"], p["page"]):
            model.outcome(p["status"], p["rate_limit_reset"], p["poll_interval"], p["body"])
            for p in _rows(folder, "feed_pages")}
    assert got == want


def test_accepted_pages_match_model(spark, folder):
    got = sorted((r.run_id, r.source_repo, r.attempt, r.page, r.n_events)
                 for r in catalog.accepted_pages(spark, data_dir(folder)).collect())
    acc = model.accepted(_rows(folder, "feed_pages"))
    want = sorted((p["run_id"], p["source_repo"], p["attempt"], p["page"], len(json.loads(p["body"])))
                  for kept in acc.values() for p in kept)
    assert got == want


def test_source_counts_and_budget_match_model(spark, folder):
    pages = _rows(folder, "feed_pages")
    acc = model.accepted(pages)
    ranks = {(p["run_id"], p["source_repo"]): p["source_rank"] for p in pages}
    counts = {(run, ranks[(run, src)], src): sum(len(json.loads(p["body"])) for p in kept)
              for (run, src), kept in acc.items()}
    got = {(r.run_id, r.source_rank, r.source_repo): (r.event_count, r.total_before, r.admitted)
           for r in catalog.record_budget(spark, data_dir(folder)).collect()}
    want = {}
    for key, n in counts.items():
        before = sum(m for k, m in counts.items() if k[0] == key[0] and k[1] < key[1])
        want[key] = (n, before, before < 300)
    assert got == want


def test_malformed_events_match_model(spark, folder):
    got = sorted((r.run_id, r.source_repo, r.page, r.position, r.reason,
                  json.dumps(json.loads(r.event_json), sort_keys=True))
                 for r in catalog.malformed_events(spark, data_dir(folder)).collect())
    acc = model.accepted(_rows(folder, "feed_pages"))
    want = sorted((p["run_id"], p["source_repo"], p["page"], pos, model.malformed(e),
                   json.dumps(e, sort_keys=True))
                  for kept in acc.values() for p, pos, e in model.events_of(kept) if model.malformed(e))
    assert got == want


def test_explode_pages_keeps_every_element(spark, folder):
    got = Counter((r.run_id, r.source_repo, r.page, r.position, json.dumps(json.loads(r.event_json), sort_keys=True))
                  for r in catalog.explode_pages(spark, data_dir(folder)).collect())
    acc = model.accepted(_rows(folder, "feed_pages"))
    want = Counter((p["run_id"], p["source_repo"], p["page"], pos, json.dumps(e, sort_keys=True))
                   for kept in acc.values() for p, pos, e in model.events_of(kept))
    assert got == want


def test_flatten_events_match_model(spark, folder):
    got = Counter(tuple(r) for r in catalog.flatten_events(spark, data_dir(folder)).collect())
    pages, runs = _rows(folder, "feed_pages"), _rows(folder, "feed_runs")
    started = {r["run_id"]: r["started_at"] for r in runs}
    acc = model.accepted(pages)
    want = Counter(model.flatten(e, p["source_repo"], p["run_id"], started.get(p["run_id"]))
                   for kept in acc.values() for p, _, e in model.events_of(kept) if not model.malformed(e))
    assert got == want


def test_ingest_rows_match_model(spark, folder):
    frames = ingest.ingest_frames(catalog._pages(spark, data_dir(folder)), catalog._runs(spark, data_dir(folder)))
    got = Counter(tuple(r) for r in frames.rows.collect())
    want = Counter(model.ingest(_rows(folder, "feed_pages"), _rows(folder, "feed_runs")))
    assert got == want


def test_ingest_without_budget_matches_model(spark):
    folder = "sf0.1"
    frames = ingest.ingest_frames(catalog._pages(spark, data_dir(folder)), catalog._runs(spark, data_dir(folder)),
                                  budget=None)
    got = Counter(tuple(r) for r in frames.rows.collect())
    want = Counter(model.ingest(_rows(folder, "feed_pages"), _rows(folder, "feed_runs"), budget=None))
    assert got == want


# Hand-made page sequences.  Bodies are made up for the test.
T0 = dt.datetime(2026, 11, 1, 12, 0, 0)


def _page(run, rank, attempt, page, status=200, body=None, reset=None, poll=None, n=3):
    if body is None:
        body = json.dumps([{"id": f"{run}-{rank}-{attempt}-{page}-{i}", "type": "PushEvent"} for i in range(n)])
    return (run, rank, f"acme/tool{rank}", attempt, page, status, reset, poll, body,
            T0 + dt.timedelta(minutes=attempt * 10 + page))


SEQUENCES = [
    ("six good pages", [_page(1, 0, 1, p) for p in range(1, 7)], [1, 2, 3, 4, 5]),
    ("short page then good", [_page(1, 0, 1, 1, n=1), _page(1, 0, 1, 2)], [1, 2]),
    ("good, empty, good", [_page(1, 0, 1, 1), _page(1, 0, 1, 2, body="[]"), _page(1, 0, 1, 3)], [1]),
    ("good then 429", [_page(1, 0, 1, 1), _page(1, 0, 1, 2, status=429)], [1]),
    ("good then network error", [_page(1, 0, 1, 1), _page(1, 0, 1, 2, status=None, body=None)], [1]),
    ("good then html", [_page(1, 0, 1, 1), _page(1, 0, 1, 2, body="<html>502</html>")], [1]),
    ("restart after 403", [_page(1, 0, 1, 1), _page(1, 0, 1, 2, status=403, reset="1795000000"),
                           _page(1, 0, 2, 1), _page(1, 0, 2, 2), _page(1, 0, 2, 3, body="[]")], [1, 2]),
    ("403 and no further attempt", [_page(1, 0, 1, 1), _page(1, 0, 1, 2, status=403)], []),
    ("403 with junk reset", [_page(1, 0, 1, 1), _page(1, 0, 1, 2, status=403, reset="soon")], [1]),
    ("junk poll header stops after page", [_page(1, 0, 1, 1, poll="soon"), _page(1, 0, 1, 2)], [1]),
    ("missing page number", [_page(1, 0, 1, 1), _page(1, 0, 1, 3)], [1]),
    ("trailing text after the array", [_page(1, 0, 1, 1), _page(1, 0, 1, 2, body="[1] x")], [1]),
    ("object body", [_page(1, 0, 1, 1, body='{"message":"Not Found"}')], []),
    ("falsy json values", [_page(1, 0, 1, 1, body=" 0 "), _page(1, 0, 1, 2)], []),
]


@pytest.mark.parametrize("name,pages,kept", SEQUENCES, ids=[s[0] for s in SEQUENCES])
def test_page_sequences(spark, name, pages, kept):
    df = spark.createDataFrame(pages, FEED_PAGES)
    got = sorted(r.page for r in feed.accepted_pages(df).collect())
    assert got == kept
    rows = [dict(zip(FEED_PAGES.names, p)) for p in pages]
    assert sorted(p["page"] for v in model.accepted(rows).values() for p in v) == kept


@pytest.mark.parametrize("counts,admitted", [
    ([300, 10], 1), ([299, 500, 10], 2), ([100, 100, 100, 100], 3), ([10, 20], 2), ([0, 50], 2),
])
def test_record_budget_boundaries(spark, counts, admitted):
    df = spark.createDataFrame([(1, i, f"s{i}", n) for i, n in enumerate(counts)],
                               "run_id long, source_rank int, source_repo string, event_count long")
    got = [r.admitted for r in budget.record_budget(df, 300).orderBy("source_rank").collect()]
    assert got == [True] * admitted + [False] * (len(counts) - admitted)
    assert all(r.admitted for r in budget.record_budget(df, None).collect())


def _well_formed(folder):
    """Raw events that no rule flags, each with its stored row."""
    for kept in model.accepted(_rows(folder, "feed_pages")).values():
        for page, _, event in model.events_of(kept):
            if not model.malformed(event):
                yield event, model.flatten(event, page["source_repo"], 0, None)


def test_budget_rejects_zero(spark):
    df = spark.createDataFrame([(1, 0, "s", 1)], "run_id long, source_rank int, source_repo string, event_count long")
    with pytest.raises(ValueError):
        budget.record_budget(df, 0)


# Made-up raw events for the flattening rules, polled as acme/tool.
FLATTEN_CASES = [
    ("{}", "acme/tool", "acme"),
    ('{"repo":{}}', "acme/tool", "acme"),
    ('{"repo":{"name":"a/b/c"}}', "a/b/c", "a"),
    ('{"repo":{"name":"solo"}}', "solo", None),
    ('{"repo":{"name":"/x"}}', "/x", ""),
    ('{"repo":{"name":""}}', "", None),
    ('{"org":{"login":"other"}}', "acme/tool", "acme"),
    ('{"actor":{"login":null}}', "acme/tool", "acme"),
]
MALFORMED_CASES = [
    ('{"repo":null}', "bad_repo"), ('{"repo":"x"}', "bad_repo"),
    ('{"repo":{"name":null}}', "bad_repo_name"), ('{"repo":{"name":7}}', "bad_repo_name"),
    ('{"actor":null}', "bad_actor"), ('{"payload":null}', "bad_payload"),
    ('{"payload":[1]}', "bad_payload"), ('{"created_at":"nope"}', "bad_created_at"),
    ('{"created_at":"2024-02-30T00:00:00Z"}', "bad_created_at"),
    ('{"created_at":"2024-01-01 00:00:00Z"}', "bad_created_at"),
    ('{"created_at":5}', "bad_created_at"), ('"message"', "not_object"), ("null", "not_object"),
    ("3", "not_object"),
]


def _events_df(spark, elements):
    body = "[" + ",".join(elements) + "]"
    pages = spark.createDataFrame([(1, 0, "acme/tool", 1, 1, 200, None, None, body, T0)], FEED_PAGES)
    return feed.explode_pages(feed.accepted_pages(pages))


def test_flatten_edge_cases(spark):
    runs = spark.createDataFrame([(1, T0, None)], FEED_RUNS)
    rows = ev.flatten_events(_events_df(spark, [c[0] for c in FLATTEN_CASES]), runs).collect()
    assert [(r.repo, r.org) for r in rows] == [(c[1], c[2]) for c in FLATTEN_CASES]
    assert all(r.inserted_at == T0 and r.run_id == 1 for r in rows)


def test_malformed_edge_cases(spark):
    events = _events_df(spark, [c[0] for c in MALFORMED_CASES] + ['{"created_at":null}', "{}"])
    got = {r.position: r.reason for r in ev.malformed_events(events).collect()}
    assert got == {i: c[1] for i, c in enumerate(MALFORMED_CASES)}


def test_run_health_report_counts(spark):
    folder = data_dir("sf0.1")
    report = {r.run_id: r for r in catalog.run_health_report(spark, folder).collect()}
    pages = _rows("sf0.1", "feed_pages")
    for run_id, row in report.items():
        mine = [p for p in pages if p["run_id"] == run_id]
        assert row.pages_landed == len(mine)
        assert row.sources_polled == len({p["source_repo"] for p in mine})
        failed = sum(model.outcome(p["status"], p["rate_limit_reset"], p["poll_interval"], p["body"])
                     in ("network_error", "http_error", "bad_response") for p in mine)
        assert row.failed_pages == failed
        attempts = Counter()
        for p in mine:
            attempts[(p["source_repo"], p["attempt"])] += 1
        restarts = len({s for s, a in attempts if a > 1})
        assert row.restarts == restarts
    assert set(report) == {p["run_id"] for p in pages}


def test_scan_feed_pages_filters_listed_sources(spark):
    folder = data_dir("sf0.01")
    from repo_activity.sources.tables import scan_feed_pages, table_path

    pages = scan_feed_pages(spark, table_path(folder, "feed_pages"), ["phogam/vex-sdk"])
    assert {r.source_repo for r in pages.collect()} == {"phogam/vex-sdk"}
    plan = plan_text(pages)
    assert "PushedFilters" in plan and "phogam/vex-sdk" in plan


def test_issue_lifecycle_matches_the_events(spark, folder):
    steps = {}
    for event, row in _well_formed(folder):
        kind = {"IssuesEvent": "issue", "PullRequestEvent": "pull_request"}.get(row[1])
        number = ((event.get("payload") or {}).get(kind) or {}).get("number") if kind else None
        if row[6] in ("opened", "reopened", "closed") and row[5] and type(number) is int:
            steps.setdefault((row[2], kind, number), []).append((row[5], row[6]))
    want = {}
    for key, found in steps.items():
        at = lambda *actions: {t for t, action in found if action in actions}
        opened, closed = min(at("opened"), default=None), max(at("closed"), default=None)
        if closed and max(at("opened", "reopened"), default=closed) > closed:
            closed = None
        want[key] = (opened, closed, len(at("reopened")), (closed - opened) // dt.timedelta(seconds=1) if opened and closed else None)
    got = catalog.issue_lifecycle(spark, data_dir(folder)).collect()
    assert len(got) == len(want) > 5 and {tuple(r[:3]): tuple(r[3:]) for r in got} == want


def test_commit_log_keeps_the_first_push_of_each_commit(spark, folder):
    string = lambda x: x if isinstance(x, str) else None
    last = lambda values: tuple((x is None, x.encode() if isinstance(x, str) else x or 0) for x in values)
    want = {}
    for event, row in _well_formed(folder):
        commits = (event.get("payload") or {}).get("commits") if row[1] == "PushEvent" else None
        for c in commits if isinstance(commits, list) else []:
            if isinstance(c, dict) and isinstance(c.get("sha"), str):
                author = c.get("author") if isinstance(c.get("author"), dict) else {}
                values = (row[5], string(author.get("name")), string(author.get("email")), string(c.get("message")))
                want[row[2], c["sha"]] = min(want.get((row[2], c["sha"]), values), values, key=last)
    got = catalog.commit_log(spark, data_dir(folder)).collect()
    assert len(got) == len(want) > 5 and {(r.repo, r.sha): tuple(r[2:]) for r in got} == want


def test_odd_issue_and_commit_events(spark):
    issue = lambda action, at, number="7", repo='{"name":"a/b"}': (
        f'{{"type":"IssuesEvent","repo":{repo},"created_at":"2026-01-0{at}T00:00:00Z","payload":{{"action":"{action}","issue":{{"number":{number}}}}}}}')
    push = lambda at, commits: f'{{"type":"PushEvent","created_at":"2026-01-0{at}T00:00:00Z","payload":{{"commits":{commits}}}}}'
    rows = _events_df(spark, [issue("closed", 5), issue("opened", 2), issue("opened", 2), issue("reopened", 4), issue("reopened", 4), issue("closed", 3),
                              issue("opened", 1, '"7"'), issue("opened", 1, "7.5"), issue("opened", 1, "null"), issue("labeled", 1), issue("opened", 6, "8"),
                              issue("closed", 5, "8"), push(3, '[{"sha":"x","message":"b"},{"sha":"x"},{"sha":"x","message":"a","author":{"name":"n"}},{"sha":5},5]'),
                              push(4, '[{"sha":"x","message":"a"}]'), push(4, '{"sha":"y"}'), push(4, "null")])
    day = lambda d: dt.datetime(2026, 1, d)
    found = sorted(map(tuple, work_items.issue_lifecycle(rows).collect()), key=lambda r: r[2])
    assert found == [("a/b", "issue", 7, day(2), day(5), 1, 3 * 86400), ("a/b", "issue", 8, day(6), None, 0, None)]
    assert list(map(tuple, work_items.commit_log(rows).collect())) == [("acme/tool", "x", day(3), "n", None, "a")]


def test_counts_of_pages_and_sources_match_model(spark, folder):
    pages = _rows(folder, "feed_pages")
    where = data_dir(folder)
    outcomes = {}
    for p in pages:
        key = p["source_repo"], model.outcome(p["status"], p["rate_limit_reset"], p["poll_interval"], p["body"])
        outcomes.setdefault(key, []).append(p["run_id"])
    got = {(r.source_repo, r.outcome): (r.pages, r.runs) for r in catalog.page_outcome_counts(spark, where).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in outcomes.items()}

    ranks = {(p["run_id"], p["source_repo"]): p["source_rank"] for p in pages}
    counts = {(run, ranks[run, source], source): sum(len(json.loads(p["body"])) for p in kept)
              for (run, source), kept in model.accepted(pages).items()}
    before = {k: sum(n for o, n in counts.items() if o[0] == k[0] and o[1] < k[1]) for k in counts}
    got = {(r.run_id, r.source_rank, r.source_repo): (r.event_count, r.running_total) for r in catalog.running_total(spark, where).collect()}
    assert got == {k: (n, before[k] + n) for k, n in counts.items()}

    want = {}
    for s in _rows(folder, "feed_sources"):
        mine = {k: n for k, n in counts.items() if k[1:] == (s["source_rank"], s["source_repo"])}
        admitted = [n for k, n in mine.items() if before[k] < 300]
        want[s["source_repo"]] = (len(mine), len(admitted), sum(mine.values()), sum(admitted))
    got = {r.source_repo: tuple(r)[2:] for r in catalog.source_starvation(spark, where).collect()}
    assert got == want


def test_parts_of_flattened_events_match_model(spark, folder):
    pages, where = _rows(folder, "feed_pages"), data_dir(folder)
    started = {r["run_id"]: r["started_at"] for r in _rows(folder, "feed_runs")}
    found = [(p, at, e) for kept in model.accepted(pages).values() for p, at, e in model.events_of(kept)]
    keys = Counter(k for *_, e in found if isinstance(e, dict) for k in e)
    assert {r.key: r.events for r in catalog.raw_event_keys(spark, where).collect()} == keys
    rows = [((p["run_id"], p["source_repo"], p["page"], at), model.flatten(e, p["source_repo"], p["run_id"], started.get(p["run_id"])))
            for p, at, e in found if not model.malformed(e)]
    assert Counter(map(tuple, catalog.repo_fallback(spark, where).collect())) == Counter((*k, r[2]) for k, r in rows)
    assert Counter(map(tuple, catalog.stamp_inserted_at(spark, where).collect())) == Counter((*k, r[9]) for k, r in rows)
    assert Counter(map(tuple, catalog.conform_types(spark, where).collect())) == Counter(r for _, r in rows)
    differ = Counter((k[1], r[2]) for k, r in rows if r[2] != k[1])
    assert {(r.source_repo, r.repo): r.events for r in catalog.repo_mismatch_by_source(spark, where).collect()} == differ


def test_lost_events_match_model_and_are_found_once(spark, folder, scratch):
    pages, runs, where = _rows(folder, "feed_pages"), _rows(folder, "feed_runs"), data_dir(folder)
    known = {r["id"] for r in _rows(folder, "repo_events")} | {r[0] for r in model.ingest(pages, runs)}
    accepted = model.accepted(pages)
    kept = {(run, source, p["attempt"], p["page"]) for (run, source), own in accepted.items() for p in own}
    ranks = {(p["run_id"], p["source_repo"]): p["source_rank"] for p in pages}
    counts = {(run, ranks[run, source]): sum(len(json.loads(p["body"])) for p in own) for (run, source), own in accepted.items()}
    started = {r["run_id"]: r["started_at"] for r in runs}
    want = {}
    for p in sorted(pages, key=lambda p: (p["fetched_at"], p["run_id"], p["source_rank"], p["attempt"], p["page"])):
        if model.outcome(p["status"], p["rate_limit_reset"], p["poll_interval"], p["body"]) in ("ok", "ok_last"):
            before = sum(n for (run, rank), n in counts.items() if run == p["run_id"] and rank < p["source_rank"])
            why = "paging" if (p["run_id"], p["source_repo"], p["attempt"], p["page"]) not in kept else "budget" if before >= 300 else "stop"
            for event in json.loads(p["body"]):
                if not model.malformed(event):
                    row = model.flatten(event, p["source_repo"], p["run_id"], started.get(p["run_id"]))
                    if row[0] is not None and row[0] not in known:
                        want.setdefault(row[0], (*row, why))
    table = f"{scratch}/events"
    stored = catalog._events(spark, where)
    event_table.append_events(spark, table, stored)
    ingested = catalog._pages(spark, where), catalog._runs(spark, where)
    got = recovery.recover_lost_events(spark, table, *ingested)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want.values(), key=str) and len(want) > 20
    assert event_table.read_event_table(spark, table).count() == stored.count() + len(want)
    assert recovery.recover_lost_events(spark, table, *ingested).count() == 0
