"""Personal data in texts, also where it is written to escape a search.

Two transducers rewrite a text: the first turns look-alike characters into
ASCII and drops invisible ones, the second turns spelled digits and disguised
"@" and "." into what they stand for. Both record which stretch of their input
each change came from. Identifiers are searched for in the text itself and in
the rewritten one, whose finds are mapped back to places in the text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketry.llm.tables import read_documents
from bucketry.llm.words import small_batches

KINDS = ("email", "ip", "card", "phone")

#: Cyrillic and Greek letters that look like the Latin letter beside them.
LOOKALIKES = dict(zip("аеорсухіјѕԁԛԝһӏАВЕКМНОРСТУХІЈЅ", "aeopcyxijsdqwhlABEKMHOPCTYXIJS")) | dict(
    zip("οανυρικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "oavupikABEZHIKMNOPTYX"))
#: Digits in the languages of the corpora: English, German, French and Spanish.
SPELLED_DIGITS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "zwo": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}
#: Ends of addresses before which a plain word "dot" stands for the mark.
DOMAIN_ENDS = "com|org|net|edu|gov|info|biz|io|co|dev|app|de|fr|es|uk|eu"

_DIGIT_WORD = "|".join(sorted(SPELLED_DIGITS, key=len, reverse=True))
_AT, _DOT = "at|arroba|arobase", "dot|punkt|point|punto"
# Bounded numbers of spaces keep the search linear in long blank stretches.
_FIRST = "".join(sorted({c for w in SPELLED_DIGITS for c in (w[0], w[0].upper())}))
_DISGUISES = re.compile(
    rf"""(?=[\s\[({{<])\s{{0,3}}+[\[({{<]\s{{0,3}}+(?:(?P<at>{_AT}|@)|(?P<dot>{_DOT}|\.))\s{{0,3}}+[\])}}>]\s{{0,3}}
       | (?<=[a-z0-9])\s{{1,3}}+(?:
             (?P<worded_at>{_AT})\s{{1,3}}
             (?=[a-z0-9-]{{1,63}}(?:(?:\.|\s{{1,3}}(?:{_DOT})\s{{1,3}})[a-z0-9-]{{1,63}}){{0,5}}?\s{{1,3}}(?:{_DOT})\s{{1,3}}(?:{DOMAIN_ENDS})\b)
           | (?P<worded_dot>{_DOT})\s{{1,3}}(?=(?:[a-z0-9-]{{1,63}}\s{{1,3}}(?:{_DOT})\s{{1,3}}){{0,5}}?(?:{DOMAIN_ENDS})\b))
       | \b(?=[{_FIRST}p])(?:(?P<plus>plus)\s{{1,3}}(?=(?:{_DIGIT_WORD})\b) | (?P<digit>{_DIGIT_WORD})\b)""",
    re.VERBOSE | re.IGNORECASE | re.ASCII)
_WRITTEN = {"at": "@", "worded_at": "@", "dot": ".", "worded_dot": ".", "plus": "+"}

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """An identifier at the code points from ``start`` up to ``end``."""

    start: int
    end: int
    kind: str


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for the others."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # From each "@" outwards: a search from the left would read long words again and again.
    floor, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        local = at - floor - len(text[floor:at].rstrip(_LOCAL)) if domain else 0
        if local:
            yield at - local, domain.end()
        floor = domain.end() if local else at + 1
        at = text.find("@", floor)


def plain_identifiers(text: str) -> list[Span]:
    """Identifiers as they are usually written, by kind and place.

    Of each kind, stretches of the right form are taken from the left without
    overlaps, and dropped if their numbers don't fit.
    """
    found = [Span(a, b, "email") for a, b in _emails(text)]
    found += [Span(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups())]
    for m in _CARD.finditer(text):
        if 12 <= m.end() - m.start() <= 37:
            digits = m.group().replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(Span(*m.span(), "card"))
    found += [Span(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m.group())) <= 15]
    return found


class Rewritten:
    """A text after the changes of a transducer, which knows where each part came from."""

    def __init__(self, text: str, pattern: re.Pattern, written: Callable[[re.Match], str]):
        parts, self._places, self._changes = [], [0], [(0, 0, 0)]
        read = made = 0
        for match in pattern.finditer(text):
            new = written(match)
            parts += (text[read : match.start()], new)
            made += match.start() - read
            read = match.end()
            self._places.append(made)
            made += len(new)
            self._changes.append((match.start(), read, made))
        self.text = "".join([*parts, text[read:]])
        self.changed = len(self._places) > 1

    def _source(self, place: int) -> tuple[int, int]:
        """The stretch of the input that the character at ``place`` came from."""
        start, end, made = self._changes[bisect_right(self._places, place) - 1]
        return (start, end) if place < made else (end + place - made, end + place - made + 1)

    def source(self, start: int, end: int) -> tuple[int, int]:
        return self._source(start)[0], self._source(end - 1)[1]


@lru_cache(maxsize=65536)
def _plain_character(character: str) -> str:
    """The ASCII character that another one looks like, an empty text for an invisible one, or the character itself."""
    if unicodedata.category(character) == "Cf":
        return ""
    digit = unicodedata.decimal(character, None)
    plain = str(digit) if digit is not None else LOOKALIKES.get(character) or unicodedata.normalize("NFKC", character)
    if unicodedata.category(character) == "Pd":
        plain = "-"
    return plain if len(plain) == 1 and plain.isascii() else character


def hidden_identifiers(text: str) -> list[Span]:
    """Identifiers that show once look-alikes, spelled digits and disguised marks are written plainly.

    The spans are places in ``text`` itself, and those that it shows anyway are among them.
    """
    odd = "" if text.isascii() else "".join(c for c in set(text) if not c.isascii() and _plain_character(c) != c)
    letters = Rewritten(text, re.compile(f"[{re.escape(odd)}]") if odd else re.compile(r"(?!)"), lambda m: _plain_character(m.group()))
    marks = Rewritten(letters.text, _DISGUISES, lambda m: _WRITTEN.get(m.lastgroup) or SPELLED_DIGITS[m.group().lower()])
    if not (letters.changed or marks.changed):
        return []
    return [Span(*letters.source(*marks.source(s.start, s.end)), s.kind) for s in plain_identifiers(marks.text)]


def identifiers(text: str) -> tuple[list[Span], list[Span]]:
    """The plain identifiers of a text and those that only show when it is rewritten.

    A rewritten find that overlaps a plain one of its kind is left out, unless
    it is a longer e-mail address. Both lists are ordered by start, then kind.
    """
    plain, more = plain_identifiers(text), []
    of_kind = {k: [s for s in plain if s.kind == k] for k in KINDS}
    for span in hidden_identifiers(text):
        known = of_kind[span.kind]
        before = bisect_right(known, span.end - 1, key=lambda s: s.start) - 1
        near = known[before] if before >= 0 and known[before].end > span.start else None
        if near is None or span.kind == "email" and span.end - span.start > near.end - near.start:
            more.append(span)
    order = lambda s: (s.start, KINDS.index(s.kind), s.end)
    return sorted(plain, key=order), sorted(more, key=order)


_SPANS = "array<struct<kind: string, start: long, end: long, disguised: boolean>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))


def personal_data(docs: DataFrame) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in each text of ``docs`` (doc_id, text).

    Returns doc_id and spans: kind, start and end of each find, in code points
    with the end left out, by start, then kind. ``disguised`` tells those that
    only show when the text is rewritten. A null or empty text has none. Null
    doc_ids and repeated rows stay as they are, other columns are ignored, and
    an empty table gives an empty result.
    """

    def found(text: str | None) -> list[dict]:
        plain, hidden = identifiers(text or "")
        both = [(s, False) for s in plain] + [(s, True) for s in hidden]
        both.sort(key=lambda pair: (pair[0].start, KINDS.index(pair[0].kind), pair[0].end))
        return [{"kind": s.kind, "start": s.start, "end": s.end, "disguised": d} for s, d in both]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            spans = pa.array([found(t.as_py()) for t in batch.column("text")], _ARROW_SPANS)
            yield pa.record_batch([batch.column("doc_id"), spans], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, f"doc_id long, spans {_SPANS}")


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Which personal data every document holds.

    ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and ``base_sha256`` are
    about the data written plainly; ``spans`` also lists disguised data, of
    which there are ``n_disguised``.
    """
    plain = F.filter("spans", lambda s: ~s["disguised"])
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in KINDS]
    return personal_data(read_documents(spark, folder)).select(
        "doc_id", *counts, F.sha2(_written(plain), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["disguised"])).cast("long").alias("n_disguised"))
