"""Spans of personal data against plain regular expressions; all data are made up for the test."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from zonalytics.llm.personal_data import KINDS, Finder, find_personal_data, mask_personal_data

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(EMAIL, text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(IP, text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(CARD, text) if 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(PHONE, text) if 10 <= len(digits(m[0])) <= 15]
    return sorted(found)


def test_equal_to_regular_expressions_on_random_texts():
    pick = random.Random(5)
    parts = [*"0123456789@@..+- ()_%aZé\n", "+1 (555) 010-0199", "4539 1488 0343 6467", "10.0.0.255", "999.1.2.3.4.5", "a.b@c-d.example"]
    find = Finder().find
    seen = set()
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 25)))
        expected = plain_spans(text)
        assert [s for s in find(text) if s[1] < 4] == expected, text
        seen |= {kind for _, kind, _ in expected}
    assert seen == {0, 1, 2, 3}


@pytest.mark.parametrize(
    "text, kind, value",
    [
        ("see https://ann:pw1@host.example/x now", "login", "https://ann:pw1@host.example"),
        ('the token = "ab12cd34ef56" is old', "account", "ab12cd34ef56"),
        ("IBAN: GB82 WEST 1234 5698 7654 32 ABC", "account", "GB82 WEST 1234 5698 7654 32"),
        ("Konto 12345678.", "account", "12345678"),
        ("account no. 12-34-56-78", "account", "12-34-56-78"),
    ],
)
def test_logins_and_accounts(text, kind, value):
    found = [(KINDS[k], text[a:b]) for a, k, b in Finder().find(text)]
    assert (kind, value) in found


@pytest.mark.parametrize("text", ["accounts 12345678", "on account of 1234", "https://host.example/a@b", "a tokenizer 123456", "token ring"])
def test_plain_texts_have_no_logins_and_accounts(text):
    assert not [s for s in Finder().find(text) if s[1] > 3]


def test_long_texts_take_time_in_proportion():
    for text in ("7" * 2_000_000, "1.a" * 700_000, "a@" * 1_000_000, "+1" * 1_000_000, "a.b" * 700_000 + "@c"):
        assert Finder().find(text) == []


def test_rows_and_masking(spark):
    text = "é mail a.b@c.example or b@c.example"
    rows = [(1, text), (1, text), (None, "10.0.0.1"), (3, None), (4, ""), (5, "nothing")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("spans", F.lit("x"))
    found = {(r["doc_id"], tuple(tuple(s) for s in r["spans"])) for r in find_personal_data(docs).collect()}
    both = (("email", 7, 20), ("email", 24, 35))
    assert found == {(1, both), (None, (("ip", 0, 8),)), (3, ()), (4, ()), (5, ())}
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert {r["text"] for r in masked.collect()} == {"é mail <email> or <email>", "<ip>", None, "", "nothing"}
    assert find_personal_data(docs.limit(0)).count() == 0
