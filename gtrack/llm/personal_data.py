"""Finding personal data, disguised or not, with offsets into the original text.

Plain patterns find e-mail and IP addresses, payment cards and phone numbers.
Texts with signs of disguise also pass a transducer that rewrites look-alike
characters, spelled digits and "at"/"dot" to what they stand for, and keeps
where each rewritten piece came from. The same patterns read the result, and
what they find there is mapped back to the source characters.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

from pyspark.sql import DataFrame

from gtrack.llm.text_spans import Span, with_spans

KINDS = ("email", "ip", "card", "phone")
_LOCAL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
#: An address starts where its run of characters does, or where the last address ended.
_EMAIL, _EMAIL_HERE = re.compile(r"(?<![A-Za-z0-9._%+-])" + _LOCAL), re.compile(_LOCAL)
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    while match := _EMAIL_HERE.match(text, at) or _EMAIL.search(text, at):
        yield match.span()
        at = match.end()


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _patterns(text: str) -> list[tuple[str, int, int]]:
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    for match in _IP.finditer(text):
        if all(len(short := part.lstrip("0")) < 4 and int(short or 0) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16 and 16 <= len(digits := _digits(match[0])) <= 19 and _luhn(digits):
            found.append(("card", *match.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


_DIGITS = {word: str(n) for n, word in enumerate("zero one two three four five six seven eight nine".split())}
#: Cyrillic and Greek letters, and the Latin letters they look like.
_LOOK_ALIKES = dict(zip("аеорсухіјѕԁһАВЕКМНОРСТХІЈЅοαρνΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhABEKMHOPCTXIJSoapvABEZHIKMNOPTYX", strict=True))
#: Full-width forms, which Unicode maps to ASCII, and characters without width.
_WIDE, _NO_WIDTH = "\uff01-\uff5e", "\u00ad\u200b-\u200d\u2060\ufeff"
_ODD = re.compile(f"[{_WIDE}{_NO_WIDTH}{''.join(_LOOK_ALIKES)}]")
#: Case is ignored for ASCII letters only, so every match is a key of the digits.
_WORDS = f"(?a:{'|'.join(_DIGITS)})"
#: Without brackets, "at" counts only before a name with spelled dots. These suffixes end any name; all others do unless
#: the name or the suffix is an ordinary word, as in "at the dot in" or "at noon dot and".
_SUFFIXES = "com|net|org|edu|gov|info|biz|dev|app|io|ai|eu|uk|us|ca|au|de|fr|es|it|nl|ch|pt|br|mx|jp|cn"
_NO_NAME = "the|a|an|this|that|each|every|any|some|no|one|another|which|my|your|his|her|its|our|their"
_NO_SUFFIX = (
    "the|an|and|or|but|on|of|if|up|he|she|we|they|you|for|from|with|was|were|are|has|had|that|this|then|when|where|which|who|not"
    f"|{_WORDS}"
)
_NAME = r"[\w-]+(?:\s+dot\s+[\w-]+)*\s+dot\s+"
_SPELLED_NAME = rf"{_NAME}(?:{_SUFFIXES})\b|(?!(?:{_NO_NAME})\s){_NAME}(?!(?:{_NO_SUFFIX})\b)[a-z]{{2,}}\b"
_DISGUISE = re.compile(
    rf"(?P<odd>{_ODD.pattern})"
    rf"|(?P<at>\s?[\[({{<]\s?(?:at|@)\s?[\])}}>]\s?|\s+at\s+(?={_SPELLED_NAME}))"
    r"|(?P<dot>\s?[\[({<]\s?(?:dot|\.)\s?[\])}>]\s?|\s+dot\s+)"
    rf"|\b(?P<digit>{_WORDS})\b(?:[\s-]+(?=(?:{_WORDS})\b))?"
    rf"|\bplus[\s-]+(?=(?:{_WORDS}|[0-9])\b)", re.I,
)
_BRACKETED = re.compile(r"[\[({<]\s?(?:at|dot|@|\.)\s?[\])}>]", re.I)
_SPELLED_DOT = re.compile(r"dot(?<=\sdot)\s", re.I)
#: A spelled digit belongs to a number only if a digit, a plus sign or another spelled digit is next to it.
_SPELLED_DIGIT = re.compile(
    rf"\b(?:{_WORDS}\b[\s().-]*+(?:[0-9]|{_WORDS}\b)|plus[\s-]+[0-9]\b)|[0-9+][\s().-]*+\b{_WORDS}\b", re.I
)


def _disguised(text: str) -> bool:
    """Whether the transducer could find anything to rewrite into an identifier."""
    if not text.isascii() and _ODD.search(text) or _BRACKETED.search(text):
        return True
    return bool(_SPELLED_DOT.search(text) or _SPELLED_DIGIT.search(text))


def _rewritten(match: re.Match) -> str:
    if odd := match["odd"]:
        return _LOOK_ALIKES.get(odd) or ("" if re.match(f"[{_NO_WIDTH}]", odd) else unicodedata.normalize("NFKC", odd))
    return "@" if match["at"] else "." if match["dot"] else _DIGITS[match["digit"].lower()] if match["digit"] else "+"


def undisguise(text: str) -> tuple[str, list[int], list[int], list[int]]:
    """The text as it reads, and for each of its pieces where it starts there, and where it starts and ends in ``text``.

    Pieces of even index are copied, those of odd index rewritten.
    """
    pieces, at, starts, sources, ends = [], 0, [], [], []
    length = 0
    for match in _DISGUISE.finditer(text):
        for piece, span in ((text[at:match.start()], (at, match.start())), (_rewritten(match), match.span())):
            pieces.append(piece)
            starts.append(length)
            sources.append(span[0])
            ends.append(span[1])
            length += len(piece)
        at = match.end()
    return "".join([*pieces, text[at:]]), [*starts, length], [*sources, at], [*ends, len(text)]


def _hidden(text: str) -> Iterator[tuple[str, int, int]]:
    """Identifiers that only the undisguised text shows, by their place in the source."""
    plain, starts, sources, ends = undisguise(text)
    for kind, start, end in _patterns(plain):
        first, last = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        if first == last and first % 2 == 0:
            continue  # copied as a whole, so the plain patterns have seen it
        begin = sources[first] if first % 2 else sources[first] + start - starts[first]
        stop = ends[last] if last % 2 else sources[last] + end - starts[last]
        while stop > begin and text[stop - 1].isspace():
            stop -= 1
        yield kind, begin, stop


def find_personal_data(text: str) -> list[Span]:
    """Spans by kind, then by start. Disguised ones are added where no plain pattern found anything."""
    spans = [Span(*found) for found in _patterns(text)]
    if _disguised(text):
        taken = sorted((s.start, s.end) for s in spans)
        for kind, start, end in _hidden(text):
            near = bisect_right(taken, (end - 1, len(text) + 1))
            if not any(a < end and start < b for a, b in taken[max(0, near - len(KINDS)):near]):
                spans.append(Span(kind, start, end, plain=False))
    return sorted(spans, key=lambda s: (KINDS.index(s.kind), s.start))


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs`` (``doc_id, text``); no spans for null, empty and clean texts.

    Repeated rows are scanned alike, and an empty table gives an empty result.
    """
    return with_spans(docs, find_personal_data)
