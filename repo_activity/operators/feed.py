"""Feed assembly: from landed HTTP responses to the raw events they carry.

The poller requests pages 1, 2, ... of a source's feed in order and stops
at the first failed, empty or missing page; a rate-limit response restarts
the source from page 1 and discards what it had gathered.  Here the landed
responses of many runs are processed at once: the per-source page walk is
a window over ``(run_id, source_repo)``, so one shuffle of the page rows
serves classification, attempt selection, acceptance and the per-source
counts, and no body crosses the network twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repo_activity.functions.json import JSON_SPACE, is_single_json_value, json_elements, kind_of_trimmed

# Page outcomes, in the order a response is checked.
NETWORK_ERROR = "network_error"
RATE_LIMITED = "rate_limited"
HTTP_ERROR = "http_error"
BAD_RESPONSE = "bad_response"
EMPTY = "empty"
OK_LAST = "ok_last"
OK = "ok"
FAILED_OUTCOMES = (NETWORK_ERROR, HTTP_ERROR, BAD_RESPONSE)

DEFAULT_MAX_PAGES = 5

# Integer header text: optional sign, white space around it allowed.
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*\z"
# Non-negative integer text (a poll interval the poller can sleep for).
_NON_NEGATIVE_TEXT = r"^\s*(\+?[0-9]+|-0+)\s*\z"

SOURCE_KEY = ["run_id", "source_repo"]


def cap_pages(pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Keep pages numbered 1 to ``max_pages``, all attempts."""
    return pages.where(F.col("page").between(1, max_pages))


def _outcome(status: Column, reset: Column, poll: Column, trimmed: Column, kind: Column) -> Column:
    falsy = (
        ((kind == "array") & (F.json_array_length(trimmed) == 0))
        | ((kind == "object") & trimmed.rlike(r"^\{\s*\}\z"))
        | ((kind == "string") & (trimmed == '""'))
        | ((kind == "number") & (F.try_variant_get(F.try_parse_json(trimmed), "$", "double") == 0))
        | ((kind == "boolean") & (trimmed == "false"))
        | (kind == "null")
    )
    reset_restarts = reset.isNull() | (reset == "") | reset.rlike(_INTEGER_TEXT)
    poll_valid = poll.isNull() | poll.rlike(_NON_NEGATIVE_TEXT)
    return (
        F.when(status.isNull(), F.lit(NETWORK_ERROR))
        .when(status == 403, F.when(reset_restarts, F.lit(RATE_LIMITED)).otherwise(F.lit(BAD_RESPONSE)))
        .when(status != 200, F.lit(HTTP_ERROR))
        .when(kind.isNull(), F.lit(BAD_RESPONSE))
        .when(falsy, F.lit(EMPTY))
        .when(kind == "array", F.when(poll_valid, F.lit(OK)).otherwise(F.lit(OK_LAST)))
        .otherwise(F.lit(BAD_RESPONSE))
    )


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add ``outcome`` to every landed response, and ``n_elements``, the length of a body's array.

    The trimmed body and its JSON kind are computed once, as columns of
    their own; the optimizer keeps them apart because the outcome refers to
    them several times, so each body is trimmed and parsed once.
    """
    staged = (pages.withColumn("_trimmed", F.btrim("body", F.lit(JSON_SPACE)))
              .withColumn("_valid", is_single_json_value("body")))
    staged = staged.withColumn("_kind", kind_of_trimmed(F.col("_trimmed"), F.col("_valid")))
    outcome = _outcome(F.col("status"), F.col("rate_limit_reset"), F.col("poll_interval"),
                       F.col("_trimmed"), F.col("_kind"))
    n_elements = F.when(F.col("_kind") == "array", F.json_array_length("_trimmed").cast("long"))
    return (staged.withColumn("outcome", outcome).withColumn("n_elements", n_elements)
            .drop("_trimmed", "_valid", "_kind"))


def latest_attempt(pages: DataFrame) -> DataFrame:
    """Keep only the greatest attempt of each source in each run."""
    w = Window.partitionBy(*SOURCE_KEY)
    return (pages.withColumn("_last", F.max("attempt").over(w))
            .where(F.col("attempt") == F.col("_last")).drop("_last"))


def mark_accepted(classified: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Mark with ``kept`` the pages the poller would have gathered, and add
    ``n_events``, the length of a kept page's event array.

    Every landed page stays in the result, so the same window output feeds
    the per-source counts, the health report and the accepted pages.
    Walking pages 1, 2, ... of the last attempt within the cap: an ``ok``
    page is kept and paging goes on; an ``ok_last`` page is kept and paging
    stops; a missing page number or any other outcome stops with that page
    not kept; a rate-limit stop discards the whole source.
    """
    source = Window.partitionBy(*SOURCE_KEY)
    in_cap = F.col("page").between(1, max_pages)
    last = F.col("attempt") == F.max("attempt").over(source)
    candidate = last & in_cap
    # Within the candidates, the position of a page number in ascending order
    # equals the number itself until the first gap.
    walk = Window.partitionBy(*SOURCE_KEY).orderBy(
        F.when(F.col("_candidate"), 0).otherwise(1), "page")
    copies = Window.partitionBy(*SOURCE_KEY, "attempt", "page").orderBy("fetched_at")
    df = (classified
          .withColumn("_candidate", candidate)
          .withColumn("_copy", F.row_number().over(copies))
          .withColumn("_pos", F.dense_rank().over(walk)))
    cand = F.col("_candidate")
    first_gap = F.min(F.when(cand & (F.col("page") != F.col("_pos")), F.col("_pos"))).over(source)
    first_stop = F.min(F.when(cand & (F.col("outcome") != OK),
                              F.struct(F.col("page").alias("p"), F.col("outcome").alias("o")))).over(source)
    df = df.withColumn("_gap", first_gap).withColumn("_stop", first_stop)
    gap, stop_page, stop_outcome = F.col("_gap"), F.col("_stop.p"), F.col("_stop.o")
    gap_first = gap.isNotNull() & (stop_page.isNull() | (gap < stop_page))
    limit = (
        F.when(gap_first, gap - 1)
        .when(stop_page.isNull(), F.lit(max_pages))
        .when(stop_outcome == OK_LAST, stop_page)
        .when(stop_outcome == RATE_LIMITED, F.lit(0))
        .otherwise(stop_page - 1)
    )
    kept = cand & (F.col("_copy") == 1) & (F.col("page") <= limit)
    return (df.withColumn("kept", F.coalesce(kept, F.lit(False)))
            .withColumn("n_events", F.when(kept, F.col("n_elements")))
            .drop("n_elements", "_candidate", "_copy", "_pos", "_gap", "_stop"))


def mark_page_counts(pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Every landed page as ``mark_accepted`` marks it, without its body.

    Bodies are parsed where they are read, so only small rows are shuffled
    and sorted for the reports that need no more than counts.
    """
    return mark_accepted(classify_pages(pages).drop("body").repartition("run_id"), max_pages)


def accepted_pages(pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """The kept pages, with their body, attempt and event count.

    Pages are hash-partitioned by ``run_id`` before they are classified, so
    the JSON checks run in parallel after the one shuffle, and the page walk
    (partitioned by run and source) reuses that partitioning.
    """
    return mark_accepted(classify_pages(pages.repartition("run_id")), max_pages).where("kept").drop("kept")


def explode_pages(accepted: DataFrame) -> DataFrame:
    """One row per element of each accepted page's event array.

    Adds ``position`` (0-based), ``event`` (the element as a VARIANT, so later
    operators need not parse it again) and ``event_json`` (its JSON text).
    Non-object elements still give a row.  The body column is dropped.
    """
    elements = json_elements("body")
    return (accepted
            .select(*[c for c in accepted.columns if c != "body"],
                    F.posexplode(elements).alias("position", "event"))
            .withColumn("event_json", F.to_json("event")))


def page_outcome_counts(classified: DataFrame) -> DataFrame:
    """Landed responses per source and outcome, with the runs they came from."""
    return (classified.groupBy("source_repo", "outcome")
            .agg(F.count(F.lit(1)).alias("pages"), F.countDistinct("run_id").alias("runs")))


CAP_PAGES_SQL = """
SELECT run_id, source_rank, source_repo, attempt, page, status, rate_limit_reset, poll_interval, body
FROM feed_pages WHERE page BETWEEN 1 AND 5
"""

LATEST_ATTEMPT_SQL = """
SELECT run_id, source_rank, source_repo, attempt, page, status, body
FROM feed_pages
QUALIFY attempt = max(attempt) OVER (PARTITION BY run_id, source_repo)
"""

SCAN_FEED_PAGES_SQL = """
SELECT run_id, source_rank, source_repo, attempt, page, status, rate_limit_reset, poll_interval, body,
       fetched_at AT TIME ZONE 'UTC' AS fetched_at
FROM feed_pages WHERE source_repo IN (SELECT source_repo FROM feed_sources)
"""
