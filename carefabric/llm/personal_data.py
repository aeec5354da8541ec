"""Personal data in texts, disguised or not, with positions in the source text.

Plain e-mail addresses, IP addresses, payment cards and phone numbers are found as written.
For disguised ones a transducer rewrites the text piece by piece: look-alike letters and
digits, spelled-out digits, and "at" and "dot" in their usual disguises.  It keeps the source
positions of every piece, so that what is found in the rewritten text maps back exactly.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _is_address(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    return 12 <= len(_digits(text)) <= 19 and _luhn(_digits(text))


LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Number in KINDS, pattern, test of a match.
NUMBERS: tuple[tuple[int, re.Pattern, Callable[[str], bool]], ...] = (
    (1, re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), _is_address),
    (2, re.compile(r"[0-9]([\x20-]?[0-9])+"), _is_card),
    (3, re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda text: 9 <= len(_digits(text)) <= 15),
)
ANY_DIGIT = re.compile("[0-9]")

# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅαοινρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "aeopcyxijsdhqwABEKMHOPCTXIJSaoivpABEZHIKMNOPTYX"))
# Full-width forms of ASCII, and the usual variants of at, dot, plus and hyphen.
LOOK_ALIKES |= {chr(0xFF01 + k): chr(0x21 + k) for k in range(94)}
LOOK_ALIKES |= {"﹫": "@", "․": ".", "。": ".", "·": ".", "‐": "-", "‑": "-", "–": "-", "−": "-"}
SPELLED = dict(zip("zero one two three four five six seven eight nine".split(), "0123456789"))
_NUMBER = "(?:" + "|".join(SPELLED) + ")"
_FEW = rf"{_NUMBER}(?:[\s,-]+{_NUMBER}){{0,18}}"
_AFTER_DOT = "(?:" + "|".join(rf"(?<={number}\.)" for number in [*SPELLED, "[0-9]"]) + ")"
_OPEN, _CLOSE = r"(?<!\s)\s*[\[({<]\s*", r"\s*[\])}>]\s*"


def _as_digits(m: re.Match) -> str:
    found = m.group().lower()
    return "+" * found.startswith("plus") + "".join(SPELLED[d] for d in re.findall(_NUMBER, found))


LOOK_ALIKE = re.compile("[" + re.escape("".join(LOOK_ALIKES)) + "]")
DISGUISES = (
    (re.compile(_OPEN + r"(?:at|@)" + _CLOSE, re.I), lambda m: "@"),
    (re.compile(_OPEN + r"(?:dot|\.)" + _CLOSE, re.I), lambda m: "."),
    # "name at host dot org": plain words count only together.
    (re.compile(r"(?<=[A-Za-z0-9])\s+at\s+(?!(?:an?|the|this|that|my|our|your|their)\s)(?=[A-Za-z0-9-]+\s+dot\s+[A-Za-z])", re.I), lambda m: "@"),
    (re.compile(r"(?<=[A-Za-z0-9])\s+dot\s+(?=[A-Za-z0-9])", re.I), lambda m: "."),
    # Spelled digits before or after a dot with digits on its other side, as in IP addresses.
    (re.compile(rf"(?:\bplus[\s-]+)?\b{_FEW}(?=\.(?:{_NUMBER}\b|[0-9]))|{_AFTER_DOT}{_FEW}\b", re.I), _as_digits),
    # Seven or more spelled digits in a row, perhaps after "plus".
    (re.compile(rf"(?:\bplus[\s-]+)?\b{_NUMBER}(?:[\s,-]+{_NUMBER}){{6,}}\b", re.I), _as_digits),
)
HINTS = (re.compile(r"[\[({<]\s*(?:at|dot|@|\.)\s*[\])}>]|\sdot\s", re.I), re.compile(rf"\b{_NUMBER}[\s,-]+{_NUMBER}[\s,-]+{_NUMBER}\b", re.I))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ backwards, so that a long unbroken string is read once only."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number in KINDS, end) of the data as written."""
    found = [(start, 0, end) for start, end in _emails(text)]
    if ANY_DIGIT.search(text):
        for kind, pattern, test in NUMBERS:
            found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if test(m.group())]
    return found


class Rewritten:
    """A text with replaced pieces; each round of replacements keeps the bounds of its pieces only."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.rounds: list[tuple[array, ...]] = []

    def replace(self, pattern: re.Pattern, by: Callable[[re.Match], str]) -> None:
        pieces = new_starts, new_ends, old_starts, old_ends = tuple(array("q") for _ in range(4))

        def note(m: re.Match) -> str:
            new = by(m)
            new_starts.append(m.start() + (new_ends[-1] - old_ends[-1] if new_ends else 0))
            new_ends.append(new_starts[-1] + len(new))
            old_starts.append(m.start())
            old_ends.append(m.end())
            return new

        self.text = pattern.sub(note, self.text)
        if new_starts:
            self.rounds.append(pieces)

    def source(self, start: int, end: int) -> tuple[int, int]:
        """Where the characters from start to end came from; a replaced piece counts as a whole."""
        for new_starts, new_ends, old_starts, old_ends in reversed(self.rounds):
            k, last = bisect_right(new_starts, start) - 1, bisect_right(new_starts, end - 1) - 1
            if k >= 0:
                start = old_starts[k] if start < new_ends[k] else start - new_ends[k] + old_ends[k]
            if last >= 0:
                end = old_ends[last] if end <= new_ends[last] else end - new_ends[last] + old_ends[last]
        return start, end


def disguised_spans(text: str) -> list[tuple[int, int, int]]:
    """Like plain_spans, for data that only shows after rewriting."""
    alike = LOOK_ALIKE.search(text) is not None
    if not alike and not any(hint.search(text) for hint in HINTS):
        return []
    rewritten = Rewritten(text)
    if alike:   # one letter for one, so positions stay
        rewritten.text = LOOK_ALIKE.sub(lambda m: LOOK_ALIKES[m.group()], text)
    for pattern, by in DISGUISES:
        rewritten.replace(pattern, by)
    if rewritten.text == text:
        return []
    spans = ((kind, rewritten.source(start, end)) for start, kind, end in plain_spans(rewritten.text))
    return [(start, kind, end) for kind, (start, end) in spans]


def personal_data(text: str | None) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, disguised) in code points by start; a null text holds nothing.

    Data found as written always stays.  Disguised data is added unless data of its kind found as
    written covers it, so the two may overlap where only a part of an address is disguised.
    """
    if not text:
        return []
    plain = plain_spans(text)
    written = [sorted((start, end) for start, k, end in plain if k == kind) for kind in range(len(KINDS))]

    def covered(start: int, kind: int, end: int) -> bool:
        """Spans of a kind don't overlap, so only the last one that starts no later can cover another."""
        before = bisect_right(written[kind], start, key=lambda s: s[0])
        return before > 0 and written[kind][before - 1][1] >= end

    more = [s for s in disguised_spans(text) if not covered(*s)]
    return [(KINDS[kind], start, end, hidden) for (start, kind, end), hidden in
            sorted([(s, False) for s in plain] + [(s, True) for s in set(more)])]


SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                     T.StructField("end", T.LongType()), T.StructField("disguised", T.BooleanType())])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """docs with personal_data, the spans of each whole text; a column of that name is replaced."""
    docs = docs.drop("personal_data")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(SPAN.names, s)) for s in personal_data(t.as_py())] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, kind)], [*batch.schema.names, "personal_data"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("personal_data", T.ArrayType(SPAN))]))
