"""Find personal data in texts, plain or disguised, with the exact places in the source.

People hide addresses from harvesters: look-alike letters from other alphabets, digits in words,
"name (at) host (dot) com". A chain of rewriting steps undoes these disguises. Each step records for
every character it writes which source characters it stands for, so that whatever the detectors find
in the plain form is reported as a span of the text as it was written.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.hashing import text_slices
from tessera.llm.tables import table, texts

KINDS = ("email", "ip", "card", "phone")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")

# Look-alikes of Latin letters in Cyrillic and Greek, then other forms of at, dot, plus and dashes.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһԛԝвкмнтАВЕКМНОРСТУХІЈЅοαρνικυτχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ＠﹫．。․‧＋﹢‐‑‒–—−",
                       "aeopcyxijsdhqwbkmhtABEKMHOPCTYXIJSoapvikutxABEZHIKMNOPTYX@@....++------"))
# Full-width forms stand at a fixed distance from ASCII.
LOOK_ALIKES |= {chr(c + 0xFEE0): chr(c) for c in [*range(48, 58), *range(65, 91), *range(97, 123)]}
DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")

_LOOKS = str.maketrans(LOOK_ALIKES)
_ODD = re.compile("[" + re.escape("".join(LOOK_ALIKES)) + "]")
_UNSEEN = re.compile("[­​-‍⁠﻿]")  # soft hyphen, zero-width marks
_GAP = r"(?:(?<!\s)\s+)?"  # from its start only, so that long gaps are read once
_BRACKETED_DOT = _GAP + r"[\[({<]\s*(?:dot|punkt|punto|point)\s*[\])}>]\s*"
_BRACKETED_AT = _GAP + r"[\[({<]\s*at\s*[\])}>]\s*"
_HIDDEN_DOT = re.compile(_BRACKETED_DOT + "| dot ", re.I)
_BRACKETED = re.compile(f"({_BRACKETED_AT})|{_BRACKETED_DOT}|(?<=[0-9]) dot (?=[0-9])", re.I)
# Bare words count only as a whole address: name at host dot tld, each in any of its forms.
_SPOKEN = re.compile(rf"(?<![\w.%+-])([A-Za-z0-9._%+-]+(?:(?:{_HIDDEN_DOT.pattern})[A-Za-z0-9._%+-]+){{0,8}})"
                     rf"(@| at |{_BRACKETED_AT})([A-Za-z0-9-]+(?:(?:\.|{_HIDDEN_DOT.pattern})[A-Za-z0-9-]+)+)(?![\w-])", re.I)
_SPELLED = re.compile(r"(?<![A-Za-z])(?:(?:plus|double|%s|[0-9])[\s,.-]*){7,}(?![A-Za-z])" % "|".join(DIGIT_WORDS), re.I)
_SPELLED_PART = re.compile(r"plus[\s,.-]*|(double[\s,.-]*)?(%s)|double[\s,.-]*([0-9])" % "|".join(DIGIT_WORDS), re.I)


def _luhn(digits: str) -> bool:
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _card(found: str) -> bool:
    digits = _NO_DIGIT.sub("", found)
    return 16 <= len(digits) <= 19 and _luhn(digits)


_CHECKS: dict[str, tuple[str, re.Pattern, Callable[[str], bool]]] = {
    "email": ("@", _EMAIL, lambda found: True),
    "ip": (".", _IP, lambda found: all(len(p.lstrip("0")) <= 3 and int(p[-3:] if len(p) > 3 else p) <= 255 for p in found.split("."))),
    "card": ("", _CARD, _card),
    "phone": ("+", _PHONE, lambda found: 8 <= len(_NO_DIGIT.sub("", found)) <= 15),
}


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """What the address pattern finds from left to right, by looking around each @ only."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        found = _EMAIL.match(text, start) if start < at else None
        if found:
            yield found.span()
            free = found.end()
        at = text.find("@", max(at + 1, free))


def plain_spans(text: str, has_digit: bool | None = None) -> list[tuple[str, int, int]]:
    """Undisguised personal data: ``(kind, start, end)`` in the order of ``KINDS``, then start."""
    spans = [("email", a, b) for a, b in _emails(text)]
    if has_digit is False:
        return spans
    for kind in KINDS[1:]:
        sign, pattern, valid = _CHECKS[kind]
        if sign in text:
            spans += [(kind, *m.span()) for m in pattern.finditer(text) if valid(m[0])]
    return spans


class Rewritten:
    """A text under rewriting; ``sources[i]`` is the source span of its character i."""

    def __init__(self, text: str):
        self.text = text
        self.sources: list[tuple[int, int]] | None = None  # None: every character is its own

    def source(self, start: int, end: int) -> tuple[int, int]:
        return (start, end) if self.sources is None else (self.sources[start][0], self.sources[end - 1][1])

    def rewrite(self, changes: list[tuple[int, int, str]]) -> None:
        """Replace the spans ``(start, end, by)``, which are in order and don't overlap."""
        if not changes:
            return
        old = self.sources or [(i, i + 1) for i in range(len(self.text))]
        text, sources, at = [], [], 0
        for start, end, by in changes:
            text += [self.text[at:start], by]
            sources += old[at:start] + [(old[start][0], old[end - 1][1])] * len(by)
            at = end
        self.text = "".join(text) + self.text[at:]
        self.sources = sources + old[at:]


def _spelled(text: str) -> list[tuple[int, int, str]]:
    changes = []
    for run in _SPELLED.finditer(text):
        parts = list(_SPELLED_PART.finditer(text, *run.span()))
        for i, m in enumerate(parts):
            double, word, digit = m.groups()
            by = "+" if not (word or digit) else 2 * digit if digit else str(DIGIT_WORDS.index(word.lower())) * (2 if double else 1)
            # spaces between two spelled digits belong to the disguise
            end = parts[i + 1].start() if i + 1 < len(parts) and not text[m.end():parts[i + 1].start()].strip(" ,.-\t\n") else m.end()
            changes.append((m.start(), end, by))
    return changes


def _spoken(text: str) -> list[tuple[int, int, str]]:
    """Signs for the words in addresses. After a bare " at " one dot at least must be hidden too:
    "see you at example.com" names no mailbox."""
    changes = []
    for m in _SPOKEN.finditer(text):
        hidden = [(*d.span(), ".") for d in _HIDDEN_DOT.finditer(text, *m.span(3))]
        if hidden or m[2].lower() != " at ":
            changes += [(*d.span(), ".") for d in _HIDDEN_DOT.finditer(text, *m.span(1))]
            changes += [(*m.span(2), "@"), *hidden]
    return changes


def undisguise(text: str) -> Rewritten | None:
    """The text in plain form with its way back; None when nothing is disguised."""
    now = Rewritten(text)
    if not text.isascii():
        if _ODD.search(text):
            now.text = text.translate(_LOOKS)  # one character for one
        now.rewrite([(*m.span(), "") for m in _UNSEEN.finditer(now.text)])
    low = now.text.lower()
    dots = any(w in low for w in ("dot", "punkt", "punto", "point"))
    if dots and ("@" in low or "at" in low):
        now.rewrite(_spoken(now.text))
    if dots or ("at" in low and any(c in low for c in "])}>")):
        now.rewrite([(*m.span(), "@" if m[1] else ".") for m in _BRACKETED.finditer(now.text)])
    if any(w in low for w in ("seven", "three", "eight", "zero", "four", "five", "nine", "two", "six", "one")):
        now.rewrite(_spelled(now.text))
    return None if now.text == text else now


def personal_spans(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Plain spans, and all spans including disguised ones, in the order of kind and start. A
    disguised span that overlaps a plain one of its kind is the same item and adds nothing."""
    has_digit = _DIGIT.search(text) is not None
    plain = plain_spans(text, has_digit)
    now = undisguise(text)
    if now is None:
        return plain, plain
    every = list(plain)
    for kind, start, end in plain_spans(now.text):
        start, end = now.source(start, end)
        if not any(k == kind and start < b and a < end for k, a, b in every):
            every.append((kind, start, end))
    return plain, sorted(every, key=lambda s: (KINDS.index(s[0]), s[1]))


_DIGIT = re.compile("[0-9]")


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Replace each span by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:] if spans else text


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): counts of plain items by kind, the SHA-256 of
    their spans, and ``spans`` with all items. A span is ``kind:start:end`` in code points, end
    exclusive. A null text is empty and holds nothing; repeated rows give repeated results."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, _ in text_slices(batch):
                rows = []
                for text in part.column("text").to_pylist():
                    plain, every = personal_spans(text)
                    kinds = [s[0] for s in plain]
                    rows.append((*map(kinds.count, KINDS), hashlib.sha256(_joined(plain).encode()).hexdigest(),
                                 _joined(every), len(every) - len(plain)))
                yield pa.record_batch([part.column("doc_id"), *map(pa.array, zip(*rows))],
                                      names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_disguised"])

    return texts(docs).mapInArrow(find, "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
                                        "base_sha256 string, spans string, n_disguised bigint")


def masked_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with its own columns, where ``text`` has every item replaced by its kind, such as
    ``[email]``. Null texts stay null."""
    at = docs.columns.index("text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, _ in text_slices(batch):
                new = [None if t is None else mask(t, personal_spans(t)[1]) for t in part.column("text").to_pylist()]
                yield part.set_column(at, part.schema.field(at), pa.array(new, part.schema.field(at).type))

    return docs.mapInArrow(replace, docs.schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(table(spark, data_dir, "documents"))
