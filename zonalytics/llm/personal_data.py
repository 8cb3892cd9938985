"""Personal data in texts: emails, network addresses, card and phone numbers, logins and account ids.

An Aho-Corasick automaton reads each text once and stops at anchors:
at-signs, plus signs, digits, ``://`` and words that announce an account.  At
an anchor, a parser for its kind of data expands to both sides and checks
what it found.  Every parser goes on after the place it has read, so a text
is read a bounded number of times, whatever it holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonalytics.llm.rows import kept_in_worker, slices

#: Kinds in the order in which spans of the same start are listed.
KINDS = ["email", "ip", "card", "phone", "login", "account"]

#: Words before an account's id, in four languages.
CUES = [
    "account", "api_key", "iban", "passport", "password", "secret", "ssn", "token",
    "konto", "kontonummer", "passwort", "reisepass",
    "compte", "mot de passe", "passeport",
    "contraseña", "cuenta", "pasaporte",
]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
NUMBER = re.compile(r"[0-9]++")
FOUR_NUMBERS = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/?#@\"'<>]++@[A-Za-z0-9.-]*[A-Za-z0-9]")
SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
BEFORE_ACCOUNT = re.compile(r"(?: (?:no|nr|number|id)\b\.?)?[ \t]{0,3}[:=#]?[ \t]{0,3}[\"']?", re.IGNORECASE)
ACCOUNT = re.compile(r"[A-Za-z0-9](?:[_-]?[A-Za-z0-9])*+")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")

DOUBLED = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = list(map(int, reversed(digits)))
    return (sum(values[::2]) + sum(DOUBLED[v] for v in values[1::2])) % 10 == 0


def iban_length(text: str) -> int:
    """Length of the longest account number with valid check digits that ``text`` starts with, or 0."""
    for end in range(len(text), 14, -1):
        plain = text[:end].replace(" ", "")
        if text[end - 1] != " " and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            return end
    return 0


class Finder:
    """Finds the spans of one text after the other."""

    def __init__(self):
        self.anchors = ahocorasick.Automaton()
        for mark, parser in [("@", self._email), ("+", self._phone), ("://", self._login)] + [
            (digit, self._number) for digit in "0123456789"
        ]:
            self.anchors.add_word(mark, (len(mark), parser))
        for cue in CUES:
            for word in (cue, cue.upper(), cue.capitalize()):
                self.anchors.add_word(word, (len(word), self._account))
        self.anchors.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """(start, kind, end) of all spans in order; kinds are positions in ``KINDS``."""
        self.spans: list[tuple[int, int, int]] = []
        self.read = [0] * len(KINDS)  # up to where each kind has been looked for
        for last, (length, parser) in self.anchors.iter(text):
            parser(text, last + 1 - length, last + 1)
        return sorted(self.spans)

    def _email(self, text: str, at: int, after: int) -> None:
        domain = DOMAIN.match(text, after)
        if not domain:
            return
        start, low = at, self.read[0]
        while start > low and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            self.spans.append((start, 0, domain.end()))
            self.read[0] = domain.end()

    def _number(self, text: str, at: int, after: int) -> None:
        if at >= self.read[1]:
            found = FOUR_NUMBERS.match(text, at)
            if found and all(len(n.lstrip("0")) <= 3 and int(n[-3:]) <= 255 for n in found.groups()):
                self.spans.append((at, 1, found.end()))
            self.read[1] = (found or NUMBER.match(text, at)).end()
        if at >= self.read[2]:
            end = self.read[2] = DIGITS.match(text, at).end()
            if 14 <= end - at <= 37:  # 19 digits have 18 places between them
                digits = text[at:end].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and passes_luhn(digits):
                    self.spans.append((at, 2, end))

    def _phone(self, text: str, at: int, after: int) -> None:
        found = PHONE.match(text, at)
        if found and 10 <= len(re.sub("[^0-9]", "", found.group())) <= 15:
            self.spans.append((at, 3, found.end()))

    def _login(self, text: str, at: int, after: int) -> None:
        found = LOGIN.match(text, after) if after >= self.read[4] else None
        start = at
        while found and start > self.read[4] and text[start - 1] in SCHEME:
            start -= 1
        if start < at:
            self.spans.append((start, 4, found.end()))
            self.read[4] = found.end()

    def _account(self, text: str, at: int, after: int) -> None:
        if at < self.read[5] or (at and text[at - 1].isalnum()):
            return
        start = BEFORE_ACCOUNT.match(text, after).end()
        if start == after:  # the cue is the beginning of a longer word
            return
        iban = IBAN.match(text, start)
        end = start + iban_length(iban.group()) if iban else start
        if end == start:
            found = ACCOUNT.match(text, start)
            if not found or len(found.group()) < 6 or len(re.findall("[0-9]", found.group())) < 4:
                return
            end = found.end()
        self.spans.append((start, 5, end))
        self.read[5] = end


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) of every row of ``docs``.

    ``spans`` lists (kind, start, end) by start, then in the order of
    ``KINDS``; places count code points and ``end`` is exclusive.  Spans of
    one kind never overlap; those of different kinds may.  Null and empty texts
    have none.  Repeated rows get equal results.

    - ``email``: a name, an at-sign and a domain with a dot
    - ``ip``: four numbers up to 255 with dots between them
    - ``card``: 14 to 19 digits with a valid check digit, single spaces or hyphens between them
    - ``phone``: 10 to 15 digits after a plus sign
    - ``login``: a web address with a user's name before the host
    - ``account``: what follows a word of ``CUES``, with four digits or more, or a valid IBAN
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = kept_in_worker("personal data", Finder).find
        for batch in slices(batches):
            found = [find(t) if t else [] for t in batch.column(1).to_pylist()]
            spans = np.array([s for one in found for s in one], np.int32).reshape(-1, 3)
            kinds = pa.DictionaryArray.from_arrays(pa.array(spans[:, 1]), KINDS).cast(pa.string())
            items = pa.StructArray.from_arrays([kinds, pa.array(spans[:, 0]), pa.array(spans[:, 2])], ["kind", "start", "end"])
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, items)], ["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, spans array<struct<kind: string, start: int, end: int>>"
    return rows.mapInArrow(run, schema).select(F.col("id").alias(id_col), "spans")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, with commas between them."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span in ``text_col`` replaced by its kind in angle brackets.

    Where spans overlap, the first one's kind stands for all.  Other columns
    stay as they are; null texts stay null.
    """

    def mask(text: str | None) -> str | None:
        parts, at = [], 0
        for start, kind, end in kept_in_worker("personal data", Finder).find(text) if text else []:
            if start >= at:
                parts += [text[at:start], f"<{KINDS[kind]}>"]
            at = max(at, end)
        return "".join(parts) + text[at:] if parts else text

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(mask, na_action="ignore")

    return docs.withColumn(text_col, masked(text_col))
