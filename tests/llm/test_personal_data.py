"""Personal data finder.  All addresses, numbers and names here are made up."""

from __future__ import annotations

import random
import re
import time

from seasonkit.llm.personal_data import PLAIN_KINDS, find_personal_data, findings, listed, luhn

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The patterns applied as they stand."""
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")))
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn(digits))
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                out.append((kind, *m.span()))
    return out


def test_plain_kinds_equal_their_patterns_on_random_texts():
    rng = random.Random(3)
    pieces = ["a", "b.c", "@", ".", "-", " ", "+", "1", "25", "255", "256", "0", "(", ")", "é", "x@y.z", "10.0.0.1", "4111 1111 1111 1111", "+49 30 1234567", "_", "%"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 25)))
        found = [(f.kind, f.start, f.end) for f in findings(text) if f.kind in PLAIN_KINDS]
        assert found == plain_spans(text), text


def kinds(text: str) -> list[str]:
    return [f.kind for f in findings(text)]


def test_checksums_and_words_nearby_decide():
    assert kinds("transfer to DE89 3704 0044 0532 0130 00 today") == ["iban"]
    assert kinds("IBAN GB82WEST12345698765432 AND MORE") == ["iban"]
    assert kinds("transfer to DE88 3704 0044 0532 0130 00 today") == []
    assert kinds("Amex card 3782 822463 10005") == ["short_card"]
    assert kinds("serial 3782 822463 10005") == []
    assert kinds("call me: 030 123 45 67") == ["local_phone"]
    assert kinds("in total 030 123 45 67") == []
    assert kinds("SSN 123-45-6789") == ["social_security"]
    assert kinds("part 123-45-6789") == []


def test_long_odd_texts_take_linear_time():
    start = time.time()
    for text in ("x" * 1_000_000, "1" * 1_000_000, "1." * 500_000, "a@" * 500_000, "+1 " * 300_000, "AB12" * 250_000, "1 " * 500_000, "x.@y" * 200_000):
        findings(text)
    assert time.time() - start < 60


def test_table(spark):
    text = "é@ post bob@example.org or 10.0.0.1"
    rows = [(1, text, "x"), (1, text, "x"), (None, "bob@example.org", "y"), (2, None, None), (3, "", "z")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, findings string")
    found = find_personal_data(documents).select("doc_id", listed(), listed("ip")).collect()
    one = (1, "email:8:23,ip:27:35", "ip:27:35")
    assert sorted(map(tuple, found), key=str) == sorted([one, one, (None, "email:0:15", ""), (2, "", ""), (3, "", "")], key=str)
    assert find_personal_data(documents.limit(0)).count() == 0
