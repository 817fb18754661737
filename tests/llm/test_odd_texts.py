"""Texts made up to be hard on the operators: endless runs, one giant word, thousands of notices."""

from __future__ import annotations

import time

import numpy as np
import pytest

from kpiloom.llm.licenses import evaluate, scan
from kpiloom.llm.packing import LONG_BLANK, default_ranks, token_ids, tokenizer
from kpiloom.llm.toxicity import MASKED, text_features


@pytest.fixture(scope="module")
def encoding():
    with open(default_ranks(), "rb") as file:
        return tokenizer(file.read())


def test_long_white_space_gives_the_same_ids(encoding):
    for blank in (" ", "\n", " \t", "　"):
        for text in (f"a {blank * 12_000}x y", f"{blank * 12_000}", f"{blank * 10_000}.{blank * 11_000}9"):
            assert LONG_BLANK.search(text)
            assert token_ids(encoding, text).tolist() == encoding.encode(text)


def test_a_million_blanks_are_encoded(encoding):
    for text in (" " * 1_000_000 + "x", "\n" * 1_000_000):
        assert encoding.decode(token_ids(encoding, text).tolist()) == text


def test_places_of_very_many_notices():
    start = time.monotonic()
    found = scan("an " + "mit license, " * 80_000)
    assert found[:4] == (160_001, 80_000, 1, 159_999) and time.monotonic() - start < 10


def test_only_licences_are_read_after_a_tag():
    assert scan("SPDX-License-Identifier: see the file")[5:] == ("", 0.0, None)
    assert evaluate("LicenseRef-Own-2 OR MIT") == ({"licenseref-own-2", "mit"}, True)
    assert evaluate("GPL-2.0-only WITH Classpath-exception-2.0 AND see") == ({"gpl"}, False)


def test_masked_words_are_found_in_linear_time():
    assert MASKED.findall("you l0ser, i-d-i-o-t! a.b _c9d plain x1 2y") == ["l0ser", "i-d-i-o-t", "a.b", "c9d"]
    start = time.monotonic()
    for text in ("a" * 1_000_000, "a-" * 500_000, "a-b" * 300_000, "a1!" * 300_000):
        assert np.isfinite(text_features(text, {"idiot"}, set())).all()
    assert time.monotonic() - start < 20
