"""Personal data found by anchors.

An Aho-Corasick automaton walks each text once and reports anchors: at-signs,
plus signs, digits, dots before digits, URL schemes and cues such as
``password``. A small parser for each kind starts at the anchor, expands to the
span's boundaries and validates it. Text away from anchors is never parsed.

Kinds are ``email``, ``ip``, ``card`` and ``phone``, and two that lean on their cue:
``login`` for addresses with a user name and password in them, and ``account`` for
the value that follows an identifier's name: bank and account numbers, passwords, keys.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import words

KINDS = ("email", "ip", "card", "phone", "login", "account")
SPAN = "struct<kind:string,start:int,end:int>"

SCHEMES = ("http://", "https://", "ftp://", "ssh://", "postgresql://", "mysql://", "mongodb://", "redis://")
CUES = ("token", "secret", "api_key", "access_key")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DIGITS = frozenset("0123456789")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LAST_PARTS = re.compile(r"\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
VALUE = re.compile(r"""["']?[ \t]*+[:=][ \t]*+["']?([A-Za-z0-9+/_-]{16,})""")
NUMBER = r"""["']?(?:[ \t]++(?:number|no\.?|nr\.?))?[ \t]*+(?:[:=#][ \t]*+)?["']?"""
IBAN = re.compile(NUMBER + r"([A-Z]{2}[0-9]{2}(?:[ -]?[A-Z0-9]{4}){2,7}(?:[ -]?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])", re.IGNORECASE | re.ASCII)
ACCOUNT = re.compile(NUMBER + r"([0-9](?:[ -]?[0-9]){7,})(?![A-Za-z0-9])", re.IGNORECASE | re.ASCII)
PASSWORD = re.compile(r"""["']?[ \t]*+[:=][ \t]*+(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|["']?([^\s"']\S*))""")

#: What a parser returns: the span it consumed, and whether that is a finding.
Found = tuple[int, int, bool] | None


def _left(text: str, at: int, least: int, allowed: frozenset) -> int:
    """Where the run of allowed characters that ends before ``at`` begins."""
    while at > least and text[at - 1] in allowed:
        at -= 1
    return at


def _email(text: str, at: int, least: int) -> Found:
    start, domain = _left(text, at, least, LOCAL), DOMAIN.match(text, at)
    return (start, domain.end(), True) if domain and start < at else None


def _ip(text: str, at: int, least: int) -> Found:
    start, rest = _left(text, at, least, DIGITS), LAST_PARTS.match(text, at)
    if not rest or start == at:
        return None
    parts = [x.lstrip("0") or "0" for x in (text[start:at], *rest.groups())]
    return start, rest.end(), all(len(x) <= 3 and int(x) <= 255 for x in parts)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _card(text: str, at: int, least: int) -> Found:
    run = CARD.match(text, at)
    if not run:
        return None
    digits = run[0].replace(" ", "").replace("-", "")
    return at, run.end(), 14 <= len(digits) <= 19 and _passes_luhn(digits)


def _phone(text: str, at: int, least: int) -> Found:
    run = PHONE.match(text, at)
    return run and (at, run.end(), 10 <= sum(x in DIGITS for x in run[0]) <= 15)


def _login(text: str, at: int, least: int) -> Found:
    address = LOGIN.match(text, text.index("//", at) + 2)
    return address and (at, address.end(), True)


def _account(text: str, at: int, least: int) -> Found:
    """A long value with digits in it, after the identifier's name and ``=`` or ``:``."""
    value = VALUE.match(text, at)
    return value and (*value.span(1), not DIGITS.isdisjoint(value[1]))


def _iban(text: str, at: int, least: int) -> Found:
    """A bank number in one piece or in groups of four. Words after it may look like more groups."""
    value = IBAN.match(text, at)
    if value:
        start, end = value.span(1)
        while end > start:
            plain = re.sub("[ -]", "", text[start:end])
            if len(plain) >= 15 and int("".join(str(int(x, 36)) for x in plain[4:] + plain[:4])) % 97 == 1:
                return start, end, True
            end = start + max(text[start:end].rfind(" "), text[start:end].rfind("-"), 0)
    return _account(text, at, least)


def _account_number(text: str, at: int, least: int) -> Found:
    value = ACCOUNT.match(text, at)
    return (*value.span(1), True) if value else _account(text, at, least)


def _password(text: str, at: int, least: int) -> Found:
    """All between quotes, or up to the next space without the punctuation around it."""
    value = PASSWORD.match(text, at)
    if not value:
        return None
    start, end = value.span(value.lastindex)
    if value.lastindex == 3:
        end = start + len(value[3].rstrip("\"',;)]}"))
    return (start, end, True) if end > start else None


def _right(text: str, at: int) -> int:
    while at < len(text) and (text[at].isalpha() or text[at] == "_"):
        at += 1
    return at


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    """Anchor strings with their kind, length and parser."""
    parsers: list[tuple[str, Callable, list[str]]] = [
        ("email", _email, ["@"]),
        ("ip", _ip, [f".{x}" for x in DIGITS]),
        ("card", _card, list(DIGITS)),
        ("phone", _phone, ["+"]),
        ("login", _login, list(SCHEMES)),
        *[
            ("account", parser, [form for cue in cues for form in (cue, cue.upper(), cue.capitalize())])
            for parser, cues in (
                (_account, CUES),
                (_iban, ["iban"]),
                (_account_number, ["account"]),
                (_password, ["password", "passwd"]),
            )
        ],
    ]
    automaton = ahocorasick.Automaton()
    for kind, parser, anchors in parsers:
        for anchor in anchors:
            automaton.add_word(anchor, (kind, len(anchor), parser))
    automaton.make_automaton()
    return automaton


def find(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of every finding, by start and then in the order of ``KINDS``.

    Positions count code points. Spans of one kind never overlap: what a
    parser has consumed is not looked at again for that kind, also when it
    turned out to be no finding.
    """
    ends, found = dict.fromkeys(KINDS, 0), []
    named, tried = 0, set()
    for last, (kind, length, parse) in _anchors().iter(text):
        at = last - length + 1
        if kind == "account" and at >= ends[kind]:
            # A value follows the whole name, which is read once however many cues are in it.
            if at >= named:
                named, tried = _right(text, at), set()
            if parse in tried:
                continue
            tried.add(parse)
            at = named
        if at >= ends[kind] and (span := parse(text, at, ends[kind])):
            start, ends[kind], good = span
            if good:
                found.append((kind, start, ends[kind]))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, spans`` for every row; ``spans`` lists kind, start and end of each finding.

    A NULL or empty text has an empty list. A text of any length is read whole, in
    time in proportion to it. Other columns are left out, whatever their names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in words.pieces(batches):
            spans = [
                [dict(zip(("kind", "start", "end"), x, strict=True)) for x in find(text or "")]
                for text in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["id", "spans"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {docs.schema[id].dataType.simpleString()}, spans array<{SPAN}>")


def masked(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with every finding replaced by its kind, as in ``[EMAIL]``.

    Where findings overlap, the one that begins first names the whole stretch.
    """
    place = docs.columns.index(text)

    def mask(value: str | None) -> str | None:
        parts, at = [], 0
        for kind, start, end in find(value or ""):
            if start >= at:
                parts += [value[at:start], f"[{kind.upper()}]"]
            at = max(at, end)
        return "".join([*parts, value[at:]]) if parts else value

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches, text):
            new = pa.array(map(mask, batch.column(place).to_pylist()), batch.schema.field(place).type)
            yield batch.set_column(place, batch.schema.field(place), new)

    return docs.mapInArrow(run, docs.schema)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
