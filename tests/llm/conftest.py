"""Helpers for the corpus operators' tests."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def corpus():
    """Small made-up documents with shared passages, near-copies and odd rows."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passages = [prose(40) for _ in range(4)]
    rows = []
    for i in range(60):
        text = prose(rng.randint(3, 120))
        if i % 3 == 0:
            text += "\n" + rng.choice(passages) + "\t" + prose(5)
        if i % 7 == 0:
            text += " " + rng.choice(passages)[3:180] + " " + rng.choice(passages)
        rows.append((i * 2 + 1, text))
    base = prose(150).split()
    for i in range(25):
        copy = list(base)
        for _ in range(rng.choice((1, 1, 2, 3))):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        rows.append((200 + i, " ".join(copy)))
    rows += [(300, rows[4][1]), (0, rows[5][1].upper()), (301, None), (302, ""), (303, " \n\t "), (304, "a"), (305, "a a a")]
    rows += [(306, "ab " * 200), (307, "x" * 1000), (308, "x" * 300 + "yz" * 200), (309, "A b　c \x1c d"), (310, rows[8][1] + "\n")]
    return rows
