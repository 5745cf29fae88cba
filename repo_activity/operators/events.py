"""From raw feed events to rows of the stored event table.

A raw event is one element of a page's JSON array, carried as a VARIANT so
that an absent key (which takes a default) stays distinct from a JSON null
(which is stored as NULL) and from a value of the wrong shape (which fails
the whole batch).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repo_activity.functions.json import (
    is_json_object,
    is_json_string,
    json_present,
    json_text,
)
from repo_activity.functions.text import org_of
from repo_activity.functions.time import parse_iso_instant
from repo_activity.sources.schema import STORED_COLUMNS

EVENT_KEY = ["run_id", "source_repo", "page", "position"]

# Reasons a raw event fails its batch, in the order they are checked.
NOT_OBJECT = "not_object"
BAD_REPO = "bad_repo"
BAD_REPO_NAME = "bad_repo_name"
BAD_ACTOR = "bad_actor"
BAD_PAYLOAD = "bad_payload"
BAD_CREATED_AT = "bad_created_at"


def _member(v: Column, key: str) -> Column:
    return F.variant_get(v, f"$.{key}", "variant")


def created_at_text(v) -> Column:
    """The event's created_at when it is a JSON string, else NULL."""
    v = F.col(v) if isinstance(v, str) else v
    member = _member(v, "created_at")
    return F.when(is_json_string(member), F.variant_get(member, "$", "string"))


def _reason(v: Column, repo: Column, name: Column, actor: Column, payload: Column, created: Column,
            created_at: Column) -> Column:
    """The first rule that an event with these members breaks, or NULL."""
    def bad_object(member):
        return member.isNotNull() & ~is_json_object(member)

    return (
        F.when(~is_json_object(v), F.lit(NOT_OBJECT))
        .when(bad_object(repo), F.lit(BAD_REPO))
        .when(name.isNotNull() & ~is_json_string(name), F.lit(BAD_REPO_NAME))
        .when(bad_object(actor), F.lit(BAD_ACTOR))
        .when(bad_object(payload), F.lit(BAD_PAYLOAD))
        .when(created.isNotNull() & ~F.is_variant_null(created) & created_at.isNull(), F.lit(BAD_CREATED_AT))
    )


def malformed_reason(v="event") -> Column:
    """Why a raw event would fail its batch, or NULL for a well-formed event.

    Absent keys never fail and a null in any other leaf is valid.
    """
    v = F.col(v) if isinstance(v, str) else v
    return _reason(v, _member(v, "repo"), F.variant_get(v, "$.repo.name", "variant"), _member(v, "actor"),
                   _member(v, "payload"), _member(v, "created_at"), parse_iso_instant(created_at_text(v)))


_MEMBERS = ["_repo", "_name", "_actor", "_payload", "_created", "_created_text", "_created_at"]


def check_events(events: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL for a well-formed event) and ``_created_at``, the
    parsed event time.

    The members the rules look at are extracted once, as columns of their
    own, so each rule reads them instead of walking the variant again, and
    the event time is parsed once for both the check and the stored value.
    """
    v = F.col("event")
    staged = (events
              .withColumn("_repo", _member(v, "repo"))
              .withColumn("_name", F.variant_get(v, "$.repo.name", "variant"))
              .withColumn("_actor", _member(v, "actor"))
              .withColumn("_payload", _member(v, "payload"))
              .withColumn("_created", _member(v, "created_at")))
    staged = staged.withColumn(
        "_created_text", F.when(is_json_string("_created"), F.variant_get("_created", "$", "string")))
    staged = staged.withColumn("_created_at", parse_iso_instant("_created_text"))

    reason = _reason(v, *(F.col(c) for c in ("_repo", "_name", "_actor", "_payload", "_created", "_created_at")))
    return staged.withColumn("reason", reason).drop(*[c for c in _MEMBERS if c != "_created_at"])


def malformed_events(events: DataFrame) -> DataFrame:
    """The exploded events that would fail a batch, with their reason."""
    return check_events(events).where(F.col("reason").isNotNull()).drop("_created_at")


def well_formed_events(events: DataFrame) -> DataFrame:
    """The exploded events no rule flags (with ``_created_at``, the parsed time)."""
    return check_events(events).where(F.col("reason").isNull()).drop("reason")


def require_well_formed(events: DataFrame) -> DataFrame:
    """The exploded events (with ``_created_at``), for jobs that must not go on without the broken ones.

    The first event that a rule flags fails the job that reads the result, so such a job writes nothing.
    """
    place = F.format_string("malformed event (%s) in run %s, %s, page %s, position %s", "reason", *EVENT_KEY)
    return check_events(events).where(F.when(F.col("reason").isNotNull(), F.raise_error(place)).isNull()).drop("reason")


def resolved_repo(v="event", polled="source_repo") -> Column:
    """The event's repository name, or the polled name when the event has none.

    A name in the event always wins, even '' or a different spelling.
    """
    v = F.col(v) if isinstance(v, str) else v
    polled = F.col(polled) if isinstance(polled, str) else polled
    return F.when(json_present(v, "$.repo.name"), json_text(v, "$.repo.name")).otherwise(polled)


def flatten_untyped(events: DataFrame) -> DataFrame:
    """Flatten raw events to the stored columns, with ``created_at`` still text.

    ``inserted_at`` comes from an ``inserted_at`` column already on the input
    (the run's start time); other columns of the input are kept.
    """
    v = F.col("event")
    repo = resolved_repo(v)
    return events.select(
        "*",
        json_text(v, "$.id").alias("id"),
        json_text(v, "$.type").alias("type"),
        repo.alias("repo"),
        json_text(v, "$.actor.login").alias("actor"),
        org_of(repo).alias("org"),
        created_at_text(v).alias("created_at"),
        json_text(v, "$.payload.action").alias("action"),
        json_text(v, "$.payload.ref").alias("ref"),
        json_text(v, "$.payload.ref_type").alias("ref_type"),
    )


def conform_types(flat: DataFrame) -> DataFrame:
    """Order and cast flattened rows to the stored table schema.

    ``created_at`` text becomes a UTC timestamp by the strict ISO rule (or
    is taken from ``_created_at`` when the time was already parsed during
    validation); text columns pass unchanged; the row count is kept.
    """
    created = F.col("created_at")
    if "_created_at" in flat.columns:
        created = F.col("_created_at")
    elif dict(flat.dtypes).get("created_at") == "string":
        created = parse_iso_instant(created)
    casts = {
        "created_at": created.cast("timestamp"),
        "inserted_at": F.col("inserted_at").cast("timestamp"),
        "run_id": F.col("run_id").cast("long"),
    }
    return flat.select([casts.get(c, F.col(c).cast("string")).alias(c) for c in STORED_COLUMNS])


def stamp_inserted_at(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach each event's run start time as ``inserted_at``.

    One time per run, independent of when the job runs, so a re-run of the
    same run stores identical rows.  ``runs`` has one row per run; the
    planner broadcasts it when its statistics are small and sort-merges
    otherwise.
    """
    stamps = runs.select("run_id", F.col("started_at").alias("inserted_at"))
    return events.join(stamps, "run_id", "left")


def flatten_events(events: DataFrame, runs: DataFrame, strict: bool = False) -> DataFrame:
    """Well-formed exploded events as typed rows of the stored table; ``strict`` fails the job at a malformed one."""
    checked = require_well_formed(events) if strict else well_formed_events(events)
    return conform_types(flatten_untyped(stamp_inserted_at(checked, runs)))


def raw_event_keys(events: DataFrame) -> DataFrame:
    """How many exploded object events carry each top-level key."""
    keys = F.explode(F.json_object_keys("event_json")).alias("key")
    return (events.where(is_json_object("event")).select(keys)
            .groupBy("key").agg(F.count(F.lit(1)).alias("events")))


def repo_mismatch_by_source(events: DataFrame) -> DataFrame:
    """Repository names inside a source's events that differ from the polled name."""
    repo = resolved_repo("event")
    return (well_formed_events(events).select("source_repo", repo.alias("repo"))
            .where(F.col("repo") != F.col("source_repo"))
            .groupBy("source_repo", "repo").agg(F.count(F.lit(1)).alias("events")))
