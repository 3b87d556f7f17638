"""Secrets in text: known forms, and weak candidates confirmed by complementary parts.

Three forms are secrets on their own: a value assigned to a secret-like name,
a cloud access key id, and a long hexadecimal run.  Other strings only may be
secrets: a mixed run of letters and digits, or a short value under a name such
as ``pwd``.  Such a candidate is reported only if an identifier (user name,
client or key id) or an endpoint (URL, host, address with port) lies within
reach in the same paragraph, found by an interval join of sorted spans.
A URL is an endpoint only up to its host: its user name is an identifier, and
its password and long tokens are candidates.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm import text as tx

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Kinds of spans, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "linked")
SPAN = "struct<kind:string,start:bigint,end:bigint,partner:string,partner_start:bigint,partner_end:bigint>"

_VALUE = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGN = re.compile(rf"(password|passwd|secret|token|api_?key){_VALUE}([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

_WEAK_VALUE = re.compile(rf"\b(?:pwd|pass|passphrase|auth|credentials?|private_?key){_VALUE}([^\s\"',;]{{4,}})", re.IGNORECASE | re.ASCII)
_WEAK_RUN = re.compile(r"(?<![A-Za-z0-9+/])(?=[a-zA-Z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{20,}")
_IDENTIFIER = re.compile(rf"\b(?:user(?:name)?|login|account|client_?id|(?:access_?)?key_?id){_VALUE}([^\s\"',;]+)", re.IGNORECASE | re.ASCII)
_ENDPOINT = re.compile(r"\b(?:host|server|endpoint)[:=]\x20*[\w.-]+|\b\d{1,3}(?:\.\d{1,3}){3}:\d{2,5}\b", re.IGNORECASE | re.ASCII)
#: Groups: user name, password, host with port, and the rest.
_URL = re.compile(
    r"\b(?:https?|ftp|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|rediss?|amqps?)(?:\+\w+)?://"
    r"(?:([^\s\"'<>/?#@:]*)(?::([^\s\"'<>/?#]*))?@)?([^\s\"'<>/?#@]*)([^\s\"'<>]*)",
    re.IGNORECASE | re.ASCII,
)
_URL_TOKEN = re.compile(r"(?<![A-Za-z0-9+])(?=[a-zA-Z+]*[0-9])(?=[a-z0-9+]*[A-Z])(?=[A-Z0-9+]*[a-z])[A-Za-z0-9+]{20,}")
_URL_VALUE_END = re.compile(r"[&#]")
_SCOPE_END = re.compile(r"\n\s*\n")


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Secrets by form alone: (start, kind index, end)."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _overlaps(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether sorted, disjoint ``spans`` meet [start, end)."""
    at = bisect_left(spans, (end,))
    return at > 0 and spans[at - 1][1] > start


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _value(match: re.Match, urls: list[tuple[int, int]]) -> tuple[int, int]:
    """Span of a named value; within a URL it ends with its parameter."""
    start, end = match.span(1)
    cut = _URL_VALUE_END.search(match.string, start, end) if _overlaps(urls, match.start(), match.start() + 1) else None
    return start, cut.start() if cut else end


def _url_spans(url: re.Match) -> tuple[list[tuple[int, int, str]], list[tuple[int, int]]]:
    """Endpoint and identifier of a URL, and the candidates in it."""
    user, password, host, rest = (url.span(k) for k in (1, 2, 3, 4))
    parts = [(host[0] if url[1] is not None else url.start(), host[1], "endpoint")]
    weak = [m.span() for m in _URL_TOKEN.finditer(url.string, *rest)]
    if url[1] and _URL_TOKEN.search(url[1]):
        weak.append(user)
    elif url[1] and url[2]:
        parts.append((*user, "identifier"))
    return parts, weak + [password] * bool(url[2])


def linked_spans(text: str, base: list[tuple[int, int, int]], reach: int) -> list[tuple]:
    """Weak candidates with a complementary part within ``reach`` characters of the same paragraph."""
    if not (":" in text or "=" in text or any(kind == 1 for _, kind, _ in base)):
        return []
    found_urls = list(_URL.finditer(text)) if "://" in text else []
    urls = [m.span() for m in found_urls]
    parts = [(*_value(m, urls), "identifier") for m in _IDENTIFIER.finditer(text)]
    parts += [(start, end, "identifier") for start, kind, end in base if kind == 1]
    parts += [(m.start(), m.end(), "endpoint") for m in _ENDPOINT.finditer(text)]
    weak = {_value(m, urls) for m in _WEAK_VALUE.finditer(text)} | {m.span() for m in _WEAK_RUN.finditer(text) if not _overlaps(urls, *m.span())}
    for url in found_urls:
        own_parts, own_weak = _url_spans(url)
        parts += own_parts
        weak.update(own_weak)
    if not parts:
        return []
    parts.sort()
    taken = _merged([(start, end) for start, _, end in base] + [part[:2] for part in parts])
    weak_spans = _merged([span for span in weak if not _overlaps(taken, *span)])
    borders = [m.start() for m in _SCOPE_END.finditer(text)] if weak_spans else []
    latest: list[tuple[int, int, str]] = []  # of the parts up to each one, that which ends last
    for part in parts:
        latest.append(max(latest[-1], part, key=lambda p: p[1]) if latest else part)
    found = []
    for start, end in weak_spans:
        after = bisect_left(parts, (start,))
        near = latest[after - 1 : after] if after else []
        near += parts[after : after + 1]
        for part in sorted(near, key=lambda p: max(p[0] - end, start - p[1])):
            gap = max(part[0] - end, start - part[1])
            if gap <= reach and bisect_left(borders, start) == bisect_left(borders, part[0]):
                found.append((start, 3, end, part[2], part[0], part[1]))
                break
    return found


def find_secrets(docs: DataFrame, text: str = "text", reach: int = 300) -> DataFrame:
    """Add ``secrets``: every span found, with kind, code-point start and exclusive end, by start and kind.

    A ``linked`` span also names the part that confirmed it.  NULL texts have
    no spans.  An existing ``secrets`` column is replaced.
    """
    tx.bounded_batches(docs.sparkSession)
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("partner", pa.string()), ("partner_start", pa.int64()), ("partner_end", pa.int64())])

    def spans(text: str | None) -> list[dict]:
        if not text:
            return []
        base = base_spans(text)
        rows = sorted([(*span, None, None, None) for span in base] + linked_spans(text, base, reach), key=lambda s: s[:3])
        return [{"kind": KINDS[k], "start": start, "end": end, "partner": p, "partner_start": a, "partner_end": b} for start, k, end, p, a, b in rows]

    @F.arrow_udf(f"array<{SPAN}>")
    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([spans(value.as_py()) for value in column], pa.list_(kind))

    return docs.withColumn("secrets", scan(F.col(text)))


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """Replace the spans in ``secrets`` by ``mask``, overlapping ones by a single one; NULL texts stay NULL."""
    tx.bounded_batches(docs.sparkSession)

    @F.arrow_udf("string")
    def masked(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        out = []
        for value, a, b in zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist(), strict=True):
            for start, end in reversed(_merged(list(zip(a or [], b or [], strict=True)))):
                value = value[:start] + mask + value[end:]
            out.append(value)
        return pa.array(out, pa.string())

    found = F.size("secrets") > 0
    return docs.withColumn(text, F.when(found, masked(F.col(text), F.col("secrets.start"), F.col("secrets.end"))).otherwise(F.col(text)))
