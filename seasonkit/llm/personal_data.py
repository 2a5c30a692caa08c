"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust the score.

Four kinds follow from their pattern and checksum alone: e-mail addresses, IP
addresses, payment cards of 16 to 19 digits and international phone numbers.
Further kinds start from a low score and count only when a checksum or a word
in front of them speaks for them: bank accounts, shorter cards, phone numbers
without a country code and social security numbers.

Every search takes time in proportion to the text, whatever it holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAIN_KINDS = ("email", "ip", "card", "phone")
SCORED_KINDS = ("iban", "short_card", "local_phone", "social_security")

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?|[A-Z0-9]{11,30})(?![A-Za-z0-9])")
_NUMBER = re.compile(r"\(?[0-9](?:[ ()./-]{0,2}[0-9])+")
_SOCIAL_SECURITY = re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}")
_DIGITS = re.compile("[0-9]+")

# Words that speak for a kind when they stand shortly before a span.
_CONTEXT = {
    "email": "e-?mail|contact|correo|courriel|kontakt",
    "ip": r"ip|address|host|server|adresse|direcci[oó]n",
    "card": "card|visa|mastercard|amex|credit|debit|karte|kreditkarte|carte|tarjeta",
    "phone": r"phone|telephone|tel|call|mobile|cell|fax|telefon|handy|t[eé]l[eé]phone|portable|tel[eé]fono|m[oó]vil",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "social_security": "ssn|social security",
}
_CONTEXT |= {"short_card": _CONTEXT["card"], "local_phone": _CONTEXT["phone"]}
_NEARBY = {kind: re.compile(rf"(?<!\w)(?:{words})(?!\w)", re.IGNORECASE) for kind, words in _CONTEXT.items()}
_REACH = 40  # characters in front of a span in which such a word counts

# Score of a span by its pattern alone, and what a checksum and a word nearby add.
PATTERN_SCORE = {
    "email": 0.7, "ip": 0.6, "card": 0.3, "phone": 0.6,
    "iban": 0.2, "short_card": 0.1, "local_phone": 0.3, "social_security": 0.3,
}
CHECKSUM_SCORE = {"card": 0.4, "iban": 0.5, "short_card": 0.2}
CONTEXT_SCORE = 0.3
MIN_SCORE = 0.6


@dataclass(frozen=True)
class Finding:
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Check digit of payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod_97(account: str) -> bool:
    """Check digits of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        size = len(before) - len(before.rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if size else None
        free = at + 1
        if domain:
            yield at - size, domain.end()
            free = domain.end()
        at = text.find("@", free)


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for match in _DOTTED.finditer(text):
        start = match.start()
        parts = match.group().split(".")
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield start, end
            start = end + 1


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = _digits(match.group())
            if 16 <= len(digits) <= 19 and luhn(digits):
                yield match.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for match in _PHONE.finditer(text):
        if 8 <= len(_digits(match.group())) <= 15:
            yield match.span()


def _ibans(text: str) -> Iterator[tuple[str, int, int, bool]]:
    for match in _IBAN.finditer(text):
        account, end = match.group(), match.end()
        if " " in account and not mod_97(account.replace(" ", "")):
            # The last group may be a word that follows the number.
            account = account.rpartition(" ")[0]
            end = match.start() + len(account)
        yield "iban", match.start(), end, len(account.replace(" ", "")) >= 15 and mod_97(account.replace(" ", ""))


def _numbers(text: str) -> Iterator[tuple[str, int, int, bool]]:
    for match in _NUMBER.finditer(text):
        found = match.group()
        if not 7 <= len(found) <= 40:
            continue
        digits = _digits(found)
        if _SOCIAL_SECURITY.fullmatch(found):
            yield "social_security", *match.span(), False
        elif 13 <= len(digits) <= 15 and "." not in found and luhn(digits):
            yield "short_card", *match.span(), True
        elif 7 <= len(digits) <= 12:
            yield "local_phone", *match.span(), False


def _score(text: str, kind: str, start: int, confirmed: bool) -> float:
    near = _NEARBY[kind].search(text[max(0, start - _REACH) : start])
    return round(PATTERN_SCORE[kind] + confirmed * CHECKSUM_SCORE.get(kind, 0) + (CONTEXT_SCORE if near else 0), 2)


def findings(text: str) -> list[Finding]:
    """Personal data in ``text``, by kind and then place (characters, end exclusive)."""
    plain = [
        Finding(kind, start, end, _score(text, kind, start, kind in CHECKSUM_SCORE))
        for kind, search in zip(PLAIN_KINDS, (_emails, _ips, _cards, _phones), strict=True)
        for start, end in search(text)
    ]
    taken = sorted((f.start, f.end) for f in plain)
    scored, at = [], 0
    for kind, start, end, confirmed in sorted([*_ibans(text), *_numbers(text)], key=lambda x: x[1]):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at < len(taken) and taken[at][0] < end:
            continue  # part of a span found above
        score = _score(text, kind, start, confirmed)
        if score >= MIN_SCORE:
            scored.append(Finding(kind, start, end, score))
    return plain + sorted(scored, key=lambda f: (SCORED_KINDS.index(f.kind), f.start))


_FINDINGS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [[vars(f) for f in findings(text.as_py() or "")] for text in batch.column("_text")]
        yield pa.RecordBatch.from_arrays([batch.column("_id"), pa.array(found, _FINDINGS)], names=["_id", "findings"])


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data in every whole text.

    Returns the id column and ``findings``, an array of ``(kind, start, end,
    score)`` ordered by kind and place; places count characters.  Null and
    empty texts have none.  Rows are independent: repeated rows give repeated
    results, a null id stays null, and other columns are ignored.
    """
    source = documents.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    kind = source.schema["_id"].dataType.simpleString()
    found = source.mapInArrow(_find, f"_id {kind}, findings array<struct<kind: string, start: long, end: long, score: double>>")
    return found.withColumnRenamed("_id", id_column)


def count_of(kind: str) -> Column:
    return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")


def listed(*kinds: str) -> Column:
    """The spans of ``kinds`` (all if none is named) as ``kind:start:end``, comma-joined."""
    chosen = F.filter("findings", lambda f: f["kind"].isin(*kinds)) if kinds else F.col("findings")
    return F.array_join(F.transform(chosen, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
