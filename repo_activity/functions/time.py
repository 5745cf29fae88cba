"""Strict parsing of the feed's ISO-8601 event times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss, an optional fraction, then Z or a +hh:mm / -hh:mm offset.
ISO_INSTANT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})"
    r"(\.[0-9]+)?(Z|([+-])([0-9]{2}):([0-9]{2}))\z"
)


def parse_iso_instant(text) -> Column:
    """UTC instant named by ``text``, or NULL when it is not a valid instant.

    Spark's own cast is lenient (no zone, a space instead of 'T', one-digit
    fields) and rejects offsets beyond 18 hours, so the form is checked with
    a pattern, the local part is cast as UTC, and the offset is applied in
    microseconds.  Impossible dates and times (Feb 30, 24:00, :60) give NULL.
    The fraction is kept to the microsecond and truncated beyond it.
    """
    text = F.col(text) if isinstance(text, str) else text
    ok = text.rlike(ISO_INSTANT)
    # Fast path: Spark's own parser handles Z and offsets up to 18 hours with
    # up to six fraction digits; the pattern check above keeps it strict.
    fast = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    local = F.regexp_extract(text, ISO_INSTANT, 1)
    fraction = F.substring(F.regexp_extract(text, ISO_INSTANT, 2), 1, 7)
    zone = F.regexp_extract(text, ISO_INSTANT, 3)
    sign = F.regexp_extract(text, ISO_INSTANT, 4)
    hours = F.regexp_extract(text, ISO_INSTANT, 5).cast("int")
    minutes = F.regexp_extract(text, ISO_INSTANT, 6).cast("int")
    local_ts = F.try_to_timestamp(F.concat(local, fraction, F.lit("Z")),
                                  F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"))
    offset_seconds = (
        F.when(zone == "Z", F.lit(0))
        .when((hours <= 23) & (minutes <= 59),
              F.when(sign == "-", -1).otherwise(1) * (hours * 3600 + minutes * 60))
    )
    micros = F.unix_micros(local_ts) - offset_seconds.cast("long") * F.lit(1_000_000)
    slow = F.when(offset_seconds.isNotNull(), F.timestamp_micros(micros))
    return F.when(ok, F.coalesce(fast, slow))
