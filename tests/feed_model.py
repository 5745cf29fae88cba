"""A plain-Python model of the feed rules, used to check the Spark operators.

It walks each run and source page by page, exactly as a sequential poller
would, with Python's ``json`` module as the strict JSON parser.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

WS = " \t\n\r\f\v"
INTEGER = re.compile(r"[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*")
NON_NEGATIVE = re.compile(r"[ \t\n\r\f\v]*(\+?[0-9]+|-0+)[ \t\n\r\f\v]*")
ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})"
                 r"(\.[0-9]+)?(Z|([+-])([0-9]{2}):([0-9]{2}))")


def _reject_constant(name):
    raise ValueError(name)


def strict_json(text):
    """(True, value) for strict JSON text, else (False, None)."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return False, None


def outcome(status, reset, poll, body):
    if status is None:
        return "network_error"
    if status == 403:
        if reset is None or reset == "" or INTEGER.fullmatch(reset):
            return "rate_limited"
        return "bad_response"
    if status != 200:
        return "http_error"
    ok, value = strict_json(body)
    if not ok:
        return "bad_response"
    if not value and value is not True:
        return "empty"
    if isinstance(value, list):
        if poll is not None and not NON_NEGATIVE.fullmatch(poll):
            return "ok_last"
        return "ok"
    return "bad_response"


def accepted(pages, max_pages=5):
    """{(run_id, source_repo): [kept page rows]} from an iterable of page dicts."""
    groups = defaultdict(list)
    for p in pages:
        groups[(p["run_id"], p["source_repo"])].append(p)
    out = {}
    for key, rows in groups.items():
        last = max(r["attempt"] for r in rows)
        cand = {r["page"]: r for r in rows if r["attempt"] == last and 1 <= r["page"] <= max_pages}
        kept = []
        page = 1
        while page <= max_pages and page in cand:
            o = outcome(cand[page]["status"], cand[page]["rate_limit_reset"],
                        cand[page]["poll_interval"], cand[page]["body"])
            if o == "ok":
                kept.append(cand[page])
                page += 1
                continue
            if o == "ok_last":
                kept.append(cand[page])
            elif o == "rate_limited":
                kept = []
            break
        out[key] = kept
    return out


def parse_instant(text):
    if not isinstance(text, str):
        return None
    m = ISO.fullmatch(text)
    if not m:
        return None
    try:
        local = dt.datetime(*(int(m.group(i)) for i in range(1, 7)))
    except ValueError:
        return None
    frac = (m.group(7) or ".")[1:7].ljust(6, "0")
    local = local.replace(microsecond=int(frac) if frac else 0)
    if m.group(8) == "Z":
        return local
    hh, mm = int(m.group(10)), int(m.group(11))
    if hh > 23 or mm > 59:
        return None
    sign = -1 if m.group(9) == "-" else 1
    return local - sign * dt.timedelta(hours=hh, minutes=mm)


def malformed(e):
    if not isinstance(e, dict):
        return "not_object"
    if "repo" in e and not isinstance(e["repo"], dict):
        return "bad_repo"
    if isinstance(e.get("repo"), dict) and "name" in e["repo"] and not isinstance(e["repo"]["name"], str):
        return "bad_repo_name"
    if "actor" in e and not isinstance(e["actor"], dict):
        return "bad_actor"
    if "payload" in e and not isinstance(e["payload"], dict):
        return "bad_payload"
    if "created_at" in e and e["created_at"] is not None and parse_instant(e["created_at"]) is None:
        return "bad_created_at"
    return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def flatten(e, source_repo, run_id, started_at):
    repo_obj = e.get("repo", {})
    repo = repo_obj["name"] if "name" in repo_obj else source_repo
    payload = e.get("payload", {})
    return (
        _text(e.get("id")), _text(e.get("type")), repo, _text(e.get("actor", {}).get("login")),
        repo.split("/")[0] if "/" in repo else None, parse_instant(e.get("created_at")),
        _text(payload.get("action")), _text(payload.get("ref")), _text(payload.get("ref_type")),
        started_at, run_id,
    )


def events_of(kept_pages):
    for p in kept_pages:
        for pos, e in enumerate(json.loads(p["body"])):
            yield p, pos, e


def ingest(pages, runs, max_pages=5, budget=300):
    """Stored rows of an ingest, as tuples in stored column order."""
    acc = accepted(pages, max_pages)
    started = {r["run_id"]: r["started_at"] for r in runs}
    per_run = defaultdict(list)
    for (run_id, source), kept in acc.items():
        rank = next(iter({p["source_rank"] for p in pages
                          if p["run_id"] == run_id and p["source_repo"] == source}))
        per_run[run_id].append((rank, source, kept))
    rows = []
    for run_id, sources in per_run.items():
        total = 0
        for rank, source, kept in sorted(sources, key=lambda s: s[0]):
            if budget is not None and total >= budget:
                break
            events = list(events_of(kept))
            total += len(events)
            if any(malformed(e) for _, _, e in events):
                break
            rows.extend(flatten(e, source, run_id, started.get(run_id)) for _, _, e in events)
    return rows
