"""Values after the name of an identifier. All numbers and passwords are made up for the tests."""

from __future__ import annotations

import pytest

from fareline.llm import pii


@pytest.mark.parametrize(
    ("text", "value"),
    [
        ("IBAN: DE89 3704 0044 0532 0130 00 and more", "DE89 3704 0044 0532 0130 00"),
        ("IBAN: DE89 3704 0044 0532 0130 00 BANK", "DE89 3704 0044 0532 0130 00"),
        ("IBAN DE89370400440532013000", "DE89370400440532013000"),
        ("account: 12345678", "12345678"),
        ("Account number: 0012345678.", "0012345678"),
        ('password: "hunter2!"', "hunter2!"),
        ('{"password": "two words", "n": 1}', "two words"),
        ("(password=x1)", "x1"),
        ("token: abcdefgh12345678", "abcdefgh12345678"),
    ],
)
def test_values_after_their_cue(text, value):
    assert [text[a:b] for kind, a, b in pii.find(text) if kind == "account"] == [value]


@pytest.mark.parametrize("text", ["IBAN DE88 3704 0044 0532 0130 00", "account of 2019", "a password is needed", "account: 1234"])
def test_no_values(text):
    assert [x for x in pii.find(text) if x[0] == "account"] == []
