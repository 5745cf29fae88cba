"""Secrets in texts: fixed patterns, and credential values that would take many guesses.

Three kinds of pattern are always secrets: an assignment to a credential name (``assign``), a cloud
access key (``access``) and a long hexadecimal number (``hex``). A value in any wider credential
context, such as ``pwd: ...`` or ``passphrase is ...``, is one when guessing it is costly
(``guess``). Its cost is the cheapest way to spell it as common words, dates, repeats, keyboard
walks, alphabet runs and characters to try out, found by dynamic programming over its positions.

Defined cases: a null or empty text has no spans. Rows are kept as they are, repeated ones too.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|auth|(?:api|access|private|secret)[_\x20-]?key)["']?\s{0,9}(?:[:=]+>?|\bis\b)\s{0,9}["']?([^\s"'<>]{8,})""",
    re.ASCII | re.IGNORECASE)
#: What a text holds at least if any pattern above matches; for Spark's rlike. It is wider than they are: any
#: case and spacing, and no word boundary, which Java and Python draw differently.
HINT = r"(?i:(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|auth|key)[\"']?\s*(?:[:=]|is))|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"
KINDS = ("assign", "access", "hex", "guess")

#: Words most often used in passwords, the commonest first.
COMMON = (
    "password 123456 qwerty admin welcome letmein login secret monkey dragon master sunshine princess football "
    "baseball shadow superman michael jordan love hello freedom whatever trustno1 starwars summer winter spring "
    "autumn hunter ranger buster soccer hockey killer george charlie andrew michelle jessica pepper daniel access "
    "joshua maggie silver william dallas yankees ashley thunder cowboy ginger hammer computer internet server test "
    "guest user root system change default temp demo example database backup office company service manager"
).split()
RANK = {w: i + 1 for i, w in enumerate(COMMON)}
LONGEST = max(map(len, COMMON))
#: Characters often written for letters.
PLAIN = str.maketrans("4@301!5$7", "aaeoiisst")
WALKS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz", "0123456789")
NEXT = {(a, b): row for row in WALKS for x in (row, row[::-1]) for a, b in zip(x, x[1:])}
DATE = re.compile(r"(?:19|20)\d\d(?:([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d")
REPEAT = re.compile(r"(.{1,8}?)\1+", re.DOTALL)


def _alphabet(text: str) -> int:
    """How many characters someone would try at each place of a text like this."""
    kinds = ((str.islower, 26), (str.isupper, 26), (str.isdigit, 10), (lambda c: not c.isalnum(), 33))
    return sum(n for test, n in kinds if any(map(test, text))) or 26


def guesses(text: str) -> float:
    """The decimal logarithm of the guesses that the cheapest spelling of a text takes."""
    n, low = len(text), text.lower()
    spans: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]  # by end: start and cost

    def add(start: int, end: int, count: float) -> None:
        spans[end].append((start, math.log10(count)))

    plain = low.translate(PLAIN)
    for i in range(n):
        for j in range(i + 3, min(n, i + LONGEST) + 1):
            if rank := RANK.get(low[i:j]) or 2 * RANK.get(plain[i:j], 0):
                add(i, j, rank * (1 if text[i:j] == low[i:j] else 4) + 1)
    for m in DATE.finditer(text):
        add(*m.span(), 150 * (365 if len(m[0]) > 4 else 1))
    for m in REPEAT.finditer(text):
        if len(m[0]) > 2:
            add(*m.span(), _alphabet(m[1]) ** len(m[1]) * len(m[0]) / len(m[1]))
    start = 0
    for i in range(1, n + 1):  # walks along a keyboard row or the alphabet
        if i == n or (low[i - 1], low[i]) not in NEXT:
            if i - start > 2:
                add(start, i, 40 * (i - start))
            start = i
    each, cost = math.log10(_alphabet(text)), [0.0] * (n + 1)
    for i in range(1, n + 1):
        cost[i] = min([cost[i - 1] + each, *(cost[a] + c for a, c in spans[i])])
    return cost[n]


_cached_guesses = lru_cache(100_000)(guesses)


def find_secrets(text: str, least_guesses: float = 12.0) -> list[tuple[str, int, int]]:
    """kind, start and end of each secret, by start; the ends are exclusive."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    fixed = [x[1:] for x in spans]
    for m in CONTEXT.finditer(text):
        start, end = m.span(1)
        if not any(a < end and start < b for a, b in fixed) and _cached_guesses(m[1]) >= least_guesses:
            spans.append(("guess", start, end))
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0])))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each secret written as [secret]; overlapping ones count as one."""
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan(docs: DataFrame, least_guesses: float = 12.0, redacted: bool = False) -> DataFrame:
    """All columns but text, with ``secrets`` (an array of kind, start, end); with ``redacted`` also the
    text without them. ``least_guesses`` is a decimal logarithm. Only texts with a hint of a secret
    leave the JVM, unless the redacted texts are asked for."""
    kind = "array<struct<kind:string,start:int,end:int>>"
    hinted = F.when(F.col("text").rlike(HINT), F.col("text"))

    @F.pandas_udf(kind)
    def found(texts):
        return texts.map(lambda t: [dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t, least_guesses)] if t else [])

    @F.pandas_udf("string")
    def cleaned(texts):
        return texts.map(lambda t: redact(t, find_secrets(t, least_guesses)) if t else t)

    out = docs.withColumn("secrets", found(hinted))
    return out.withColumn("text", F.coalesce(cleaned(hinted), "text")) if redacted else out.drop("text")
