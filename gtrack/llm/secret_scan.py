"""Finding secrets in source code, configuration and prose.

Three plain patterns find assignments to well-known names, access keys and
long hexadecimal strings. Beyond those, a text is read as source or
configuration: assignments become name-literal pairs, a name given another
name's value takes its literal, and every literal is scored by how sensitive
the names it reaches are and by how random it looks.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame

from gtrack.llm.text_spans import Span, overlaps, with_spans

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: A key block may span lines, quoted or not. Other literals end with their line.
_PEM = r"-----BEGIN [A-Z0-9 ]++-----(?:(?!-----)[\s\S])*+-----END [A-Z0-9 ]++-----"
_PAIR = re.compile(
    r"""(?<![\w.-])(?P<name>[A-Za-z_][\w.-]*+)["'\]]{0,2}[ \t]*+(?:=>|:=|[:=])[ \t]*+"""
    rf"""(?:(?:["'`]{{1,3}}|[|>][+-]?)?\s*+(?P<pem>{_PEM})"""
    r"""|"(?P<double>(?:[^"\n\\]|\\.)*+)"|'(?P<single>(?:[^'\n\\]|\\.)*+)'|`(?P<back>(?:[^`\n\\]|\\.)*+)`"""
    r"""|(?P<bare>\$\{[^\s"'`{}]++\}|[^\s"'`,;(){}\[\]<>]++))""", re.A,
)
#: A name as a value: bare, $NAME, ${NAME} or ${NAME:-default}. Only those with a dollar sign may be quoted.
_REFERENCE = re.compile(r"\$\{(?P<braced>[A-Za-z_][\w.-]*+)(?::[^}]*+)?\}|\$?(?P<name>[A-Za-z_][\w.-]*+)", re.A)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
#: How sensitive a name is by the words in it.
_SENSITIVE = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "credential": 3, "credentials": 3,
    "token": 2, "apikey": 3, "auth": 2, "authorization": 2, "bearer": 2, "signature": 1, "private": 1, "access": 1,
    "api": 1, "key": 1, "encryption": 1, "client": 1, "session": 1,
}
_PLACEHOLDER = re.compile(r"(?i)^(?:\$|<|%|\{)|example|change_?me|placeholder|your[_-]|xxxx|^(?:none|null|true|false|undefined)$")
_KEY_BLOCK = re.compile(r"\s*-----BEGIN ")
_ENOUGH = 4.0


def _sensitivity(name: str) -> int:
    return sum(_SENSITIVE.get(part.lower(), 0) for part in _NAME_PART.findall(name))


def _randomness(literal: str) -> float:
    """Up to 3: bits per character over 1.5, for key blocks and literals of 8 or more characters without spaces that mix digits and letters."""
    if len(literal) < 8 or _PLACEHOLDER.search(literal) or " " in literal and not _KEY_BLOCK.match(literal):
        return 0.0
    if not any(c.isdigit() for c in literal) or not any(c.isalpha() for c in literal):
        return 0.0
    n = len(literal)
    return min(3.0, -sum(k / n * math.log2(k / n) for k in Counter(literal).values()) / 1.5)


def _pairs(text: str) -> Iterator[re.Match]:
    """Name-literal pairs, also those inside a quoted literal, such as a command's."""
    at = 0
    while pair := _PAIR.search(text, at):
        yield pair
        at = pair.end() if pair["bare"] or pair["pem"] else pair.start(pair.lastgroup)


def _last_part(name: str) -> str:
    """The name without what qualifies it, marked by a leading dot."""
    return "." + name.rpartition(".")[2]


def _reached_sensitivity(names: set[str], sources: dict[str, set[str]]) -> dict[str, int]:
    """For each name, how sensitive the most sensitive name is that takes its value, directly or through others."""
    reached: dict[str, int] = {}
    for name in sorted(names, key=_sensitivity, reverse=True):
        waiting, sensitivity = [name], _sensitivity(name)
        while waiting:
            if (source := waiting.pop()) not in reached:
                reached[source] = sensitivity
                waiting += sources.get(source, ())
    return reached


def _named_literals(text: str) -> list[Span]:
    """Spans of name-literal pairs whose literal reaches a sensitive name, wherever in the text that name is assigned."""
    pairs = list(_pairs(text))
    names = {pair["name"] for pair in pairs}
    sources: dict[str, set[str]] = {}
    for name in names:
        sources.setdefault(_last_part(name), set()).add(name)
    literals = []
    for pair in pairs:
        literal = pair[pair.lastgroup]
        reference = _REFERENCE.fullmatch(literal)
        if reference and (pair["bare"] or literal.startswith("$")):
            source = reference["braced"] or reference["name"]
            source = source if source in names else _last_part(source)
            if source in names or source in sources:
                sources.setdefault(pair["name"], set()).add(source)
                continue
        literals.append((pair["name"], literal, pair.span()))
    reached = _reached_sensitivity(names, sources)
    return [
        Span("assign", *span, plain=False) for name, literal, span in literals
        if reached[name] >= 2 and (random := _randomness(literal)) and reached[name] + random >= _ENOUGH
    ]


def _joined(spans: list[Span]) -> tuple[list[int], list[int]]:
    """Starts and ends of what the spans cover, overlapping ones as one."""
    starts, ends = [], []
    for span in sorted(spans, key=lambda s: s.start):
        if ends and span.start < ends[-1]:
            ends[-1] = max(ends[-1], span.end)
        else:
            starts.append(span.start)
            ends.append(span.end)
    return starts, ends


def find_secrets(text: str) -> list[Span]:
    """Spans by start, then by kind. The method adds only what no plain pattern touches."""
    spans = []
    if "=" in text or ":" in text:
        spans += [Span("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [Span("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [Span("hex", *m.span()) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        added: list[Span] = []
        starts, ends = _joined(spans)
        for span in sorted(set(_named_literals(text)), key=lambda s: (s.start, -s.end)):
            before = bisect_left(starts, span.end)
            if not (before and ends[before - 1] > span.start) and not overlaps(added[-1:], span.start, span.end):
                added.append(span)
        spans += added
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs`` (``doc_id, text``); no spans for null, empty and clean texts.

    Repeated rows are scanned alike, and an empty table gives an empty result.
    """
    return with_spans(docs, find_secrets)
