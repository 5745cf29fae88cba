"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark SQL built-ins, so it
runs inside whole-stage code generation on the executors; no Python UDF.
"""

from repo_activity.functions.json import (
    is_json_object,
    is_json_string,
    json_elements,
    json_kind,
    json_present,
    json_text,
    parse_strict_json,
)
from repo_activity.functions.text import is_bot, org_of
from repo_activity.functions.time import parse_iso_instant

__all__ = [
    "is_bot",
    "is_json_object",
    "is_json_string",
    "json_elements",
    "json_kind",
    "json_present",
    "json_text",
    "org_of",
    "parse_iso_instant",
    "parse_strict_json",
]
