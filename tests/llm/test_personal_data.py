"""Plain patterns against the patterns as written, and disguised identifiers. All persons and numbers are made up."""

import random
import re

import pytest

from gtrack.llm.personal_data import KINDS, find_personal_data, scan_personal_data


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain(text):
    def count(m):
        return re.sub("[^0-9]", "", m[0])

    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(count(m)) <= 19 and luhn(count(m))]
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(count(m)) <= 15]
    return sorted(found, key=lambda f: (KINDS.index(f[0]), f[1]))


def test_plain_spans_on_random_pieces():
    rng = random.Random(8)
    pieces = ["a", "b.c", "@", "@", ".", "..", "x-y", "%", "+", "+49", "12", "255", "256", "007", "4111 1111", "1111-1111", "(0)", " ", "-", "é", "\n"]
    for _ in range(6000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 16)))
        assert [s[:3] for s in find_personal_data(text) if s.plain] == plain(text), text


@pytest.mark.parametrize("text, kind, part", [
    ("write to jane.doe (at) mail [dot] example (dot) com today", "email", "jane.doe (at) mail [dot] example (dot) com"),
    ("é: bob at example dot org, thanks", "email", "bob at example dot org"),
    ("ola at any dot com", "email", "ola at any dot com"),
    ("ola at firma dot se", "email", "ola at firma dot se"),
    ("Ask raj at mail dot example dot in or call", "email", "raj at mail dot example dot in"),
    ("mаry＠example．com", "email", "mаry＠example．com"),
    ("ann\u200b@example.com!", "email", "ann\u200b@example.com"),
    ("call plus four nine three zero one two three four five six", "phone", "plus four nine three zero one two three four five six"),
    ("four one one one one one one one one one one one one one one one now", "card", "four one one one one one one one one one one one one one one one"),
    ("host ten at 10 dot 0 dot 0 dot 12 up", "ip", "10 dot 0 dot 0 dot 12"),
    ("+1 555 zero one two three 4567", "phone", "+1 555 zero one two three 4567"),
    ("+1 (555) 010 three 567", "phone", "+1 (555) 010 three 567"),
    ("4111 1111 1111 111 one", "card", "4111 1111 1111 111 one"),
    ("at 192.168.one.7 now", "ip", "192.168.one.7"),
    ("bo\tat\texample\tdot\torg", "email", "bo\tat\texample\tdot\torg"),
])
def test_disguised_identifiers(text, kind, part):
    assert [(s.kind, text[s.start:s.end]) for s in find_personal_data(text)] == [(kind, part)]


@pytest.mark.parametrize("text", ["", "Look at the dot on one of two maps at home.", "one two three four five six seven eight", "Привет, как дела?", "v1.2.3 @home", "Look at the dot in the middle.", "We stop at noon dot and leave.", "ſix ſeven dot 1 fıve"])
def test_clean_texts(text):
    assert find_personal_data(text) == []


def test_odd_rows(documents):
    long = "a" * 300_000 + " " + "1" * 100_000 + " bo@example.com " + "." * 100_000 + "+1" + "(" * 100_000 + " dot "
    rows = [(1, None), (2, ""), (3, long), (4, "bo@example.com"), (4, "bo@example.com")]
    got = [(r.doc_id, [(s.kind, s.start) for s in r.spans]) for r in scan_personal_data(documents(rows)).orderBy("doc_id").collect()]
    assert got == [(1, []), (2, []), (3, [("email", 400_002)]), (4, [("email", 0)]), (4, [("email", 0)])]
    assert scan_personal_data(documents([])).count() == 0
