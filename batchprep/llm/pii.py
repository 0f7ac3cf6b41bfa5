"""Find personal data: patterns propose spans, checksums confirm them, context adjusts the score.

Emails, IP addresses, payment cards and international phone numbers are
reported whenever their pattern and their check (octet range, Luhn, digit
count) hold. Weaker kinds need more: account numbers must pass the mod-97 check,
and phone numbers without a country code need a telling word nearby. So do secrets,
such as access tokens: runs of mixed letters and digits that could as well be ids.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "local_phone", "secret")
BASE_KINDS = KINDS[:4]

#: Words that raise the score of a span of that kind when they stand just before or after it.
CONTEXT = {
    "email": ("mail", "contact", "correo", "courriel"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "mastercard", "credit", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "telefon", "téléphone", "teléfono"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "local_phone": ("phone", "tel", "call", "mobile", "fax", "telefon", "téléphone", "teléfono"),
    "secret": (
        "token", "secret", "password", "passwd", "pwd", "key", "apikey", "api_key", "access_key", "secret_key",
        "access_token", "bearer", "credential", "credentials",
    ),
}
#: Score of a confirmed span without context; what context adds; the score a span must reach.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.3, "secret": 0.3}
CONTEXT_BONUS = 0.3
THRESHOLD = 0.5
CONTEXT_CHARS = 30

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9A-Za-z+])\(?0?[1-9][0-9]{1,3}\)?[ .-][0-9]{3}[ .-]?[0-9]{4}(?![0-9A-Za-z])")
_SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,256}+(?![A-Za-z0-9+/_-])")
#: Random strings change from letters to digits often, words with a number in them rarely.
_LETTER_DIGIT = re.compile(r"[A-Za-z][0-9]")
MIN_CHANGES = 3
_WORD = re.compile(r"\w+")
_NOT_DIGIT = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an IBAN leaves remainder 1 once its first four characters are moved to the end."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost emails; reading outwards from each ``@`` keeps long runs of letters linear."""
    at = text.find("@")
    if at < 0:
        return
    backwards, n, free = text[::-1], len(text), 0
    while at >= 0:
        local = _LOCAL_PART.match(backwards, n - at, n - free)
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield at - len(local.group()), domain.end()
            free = domain.end()
        at = text.find("@", max(free, at + 1))


def _candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose pattern and check both hold."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m.group())
        if 14 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m.group())) <= 15:
                yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        if mod97(m.group().replace(" ", "")):
            yield "iban", *m.span()
    for m in _LOCAL_PHONE.finditer(text):
        yield "local_phone", *m.span()
    for m in _SECRET.finditer(text):
        if len(_LETTER_DIGIT.findall(m.group())) >= MIN_CHANGES:
            yield "secret", *m.span()


def find_spans(text: str) -> list[Span]:
    """All personal data in ``text`` by start, then kind; weaker kinds never overlap a confirmed span."""
    spans: list[Span] = []
    taken: list[tuple[int, int]] = []
    found = list(_candidates(text))
    # Confirmed spans as places in order that don't overlap, so a weaker one is looked up instead of compared with all.
    for start, end in sorted((start, end) for kind, start, end in found if kind in BASE_KINDS):
        if taken and start < taken[-1][1]:
            taken[-1] = taken[-1][0], max(end, taken[-1][1])
        else:
            taken.append((start, end))
    for kind, start, end in found:
        around = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
        told = not set(_WORD.findall(around.lower())).isdisjoint(CONTEXT[kind])
        score = min(1.0, BASE_SCORE[kind] + CONTEXT_BONUS * told)
        if score < THRESHOLD:
            continue
        if kind not in BASE_KINDS:
            place = bisect_left(taken, (end,))
            if place and taken[place - 1][1] > start:
                continue
            taken.insert(place, (start, end))
        spans.append(Span(start, end, kind, score))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``pii``: its spans as (start, end, kind, score), in code points, end exclusive.

    Null and empty texts have no spans. Every row is kept, repeats included,
    and an existing column named ``pii`` is replaced.
    """

    @F.pandas_udf("array<struct<start:int,end:int,kind:string,score:double>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(lambda t: [s._asdict() for s in find_spans(t)])

    return docs.withColumn("pii", spans(F.col(text_col)))
