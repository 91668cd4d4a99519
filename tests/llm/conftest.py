"""Rows for the corpus operator tests."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and to in river stone cloud window garden paper silver market letter winter evening".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", "s", "ing", "ed."]) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Made-up documents: nulls, empty, blank and very long texts, copies, near
    copies, shared lines and passages, loops and characters of several bytes."""
    shared, passage = "All rights reserved by the  Example  company", prose(99, 60)
    texts: dict[int, str | None] = {1: None, 2: "", 3: " \n\t ", 4: "word", 5: "two words", 6: "\n\n"}
    for i in range(10, 30):
        texts[i] = prose(i, 80)
    for i in range(30, 36):
        texts[i] = texts[10]
    for i in range(36, 40):
        texts[i] = texts[11] + f" {prose(i, 1)}"
    for i in range(40, 46):
        texts[i] = f"{prose(i, 30)}\n  {shared.upper() if i % 2 else shared} \n{prose(i + 1000, 30)}"
    for i in range(46, 50):
        texts[i] = f"{prose(i, 20)} {passage} {prose(i + 1000, 20)}"
    texts[50] = "ab" * 400
    texts[51] = "é" * 300 + " " + passage
    texts[52] = "same line over and over again\n" * 40
    texts[53] = prose(53, 30_000)
    texts[54] = "one two three " * 60
    return texts
