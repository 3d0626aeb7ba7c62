"""Find personal data in texts: patterns propose spans, checksums confirm them, context decides doubtful ones.

Every pattern reads a text once, however long it is: no part of a text can
start a second search over the same characters.
"""

from __future__ import annotations

import re
from typing import Callable, Iterator, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
#: Score from which a span counts as personal data.
LEAST_SCORE = 0.5
#: Characters on either side in which context words count, and what one kind of word adds.
CONTEXT_REACH, CONTEXT_SCORE = 40, 0.25
#: Letters in an IBAN by country, from the public registry.
IBAN_LENGTHS = {
    "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18,
    "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IS": 26, "IT": 27, "LI": 21, "LT": 20, "LU": 20,
    "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SA": 24, "SE": 24, "SI": 19,
    "SK": 24, "TR": 26, "UA": 29,
}
_MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number holds."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether the check digits of an IBAN hold."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _matches(pattern: str, confirm: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    find = re.compile(pattern).finditer

    def spans(text: str) -> Iterator[tuple[int, int]]:
        return (m.span() for m in find(text) if confirm(m[0]))
    return spans


_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a mailbox name, ``@`` and a host name with a dot."""
    free = 0
    for host in _HOST.finditer(text):
        at = host.start()
        start = free + len(text[free:at].rstrip(_MAILBOX))
        free = host.end() if start < at else at + 1
        if start < at:
            yield start, free


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Confirmed account numbers, solid or with a space after every fourth letter."""
    for m in _IBAN.finditer(text):
        size = IBAN_LENGTHS.get(m[0][:2], 0)
        spaced = " " in m[0]
        solid = m[0].replace(" ", "")[:size] if spaced else m[0]
        if len(solid) == size and mod97(solid):
            yield m.start(), m.start() + size + spaced * ((size - 1) // 4)


class Kind(NamedTuple):
    """A kind of personal data: how spans are found, their score alone, and words that support them nearby."""
    find: Callable[[str], Iterator[tuple[int, int]]]
    score: float
    context: str


#: In order of precedence.  The last two look like many other numbers, so they need a supporting word.
KINDS = {
    "email": Kind(_emails, 0.75, r"(?:e-?)?mail|contact|correo|courriel|kontakt"),
    "ip": Kind(_matches(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
                        lambda s: all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256
                                      for part in s.split("."))), 0.5, r"ip|address|host|server|login"),
    "card": Kind(_matches(r"[0-9](?:[ -]?[0-9])++",
                          lambda s: 14 <= len(_digits(s)) <= 19 and luhn(_digits(s))),
                 0.75, r"card|credit|visa|mastercard|payment|karte|carte|tarjeta"),
    "phone": Kind(_matches(r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 10 <= len(_digits(s)) <= 15),
                  0.5, r"phone|tel|call|mobile|cell|fax|telefon|tél"),
    "iban": Kind(_ibans, 0.75, r"iban|bank|account|konto|cuenta|compte"),
    "local_phone": Kind(_matches(r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])", bool),
                        0.25, r"phone|tel|call|mobile|cell|fax"),
    "social_security": Kind(_matches(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", bool),
                            0.25, r"ssn|social security"),
}
_CONTEXT = {name: re.compile(rf"(?<!\w)(?:{kind.context})(?!\w)", re.IGNORECASE) for name, kind in KINDS.items()}


def _covered(text: str, spans: list[dict]) -> bytearray:
    covered = bytearray(len(text))
    for span in spans:
        covered[span["start"]:span["end"]] = b"\1" * (span["end"] - span["start"])
    return covered


def personal_spans(text: str) -> list[dict]:
    """``kind``, ``start``, ``end`` and ``score`` of the personal data in one text, by start and then kind."""
    found: list[dict] = []
    taken = bytearray()
    for name, kind in KINDS.items():
        for start, end in kind.find(text):
            nearby = text[max(0, start - CONTEXT_REACH):start] + "\n" + text[end:end + CONTEXT_REACH]
            score = kind.score + CONTEXT_SCORE * bool(_CONTEXT[name].search(nearby))
            if score < LEAST_SCORE:
                continue
            if kind.score < LEAST_SCORE:
                taken = taken or _covered(text, found)
                if any(taken[start:end]):
                    continue
                taken[start:end] = b"\1" * (end - start)
            found.append({"kind": name, "start": start, "end": end, "score": score})
    return sorted(found, key=lambda span: span["start"])


def _find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for part in texts:
        yield pd.Series([personal_spans(text or "") for text in part], dtype=object)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` for every document.

    Reads ``doc_id`` and ``text``.  A span has ``kind`` (see :data:`KINDS`),
    ``start`` and ``end`` (characters, end exclusive) and ``score`` (up to 1).
    Spans of one kind never overlap.  They are sorted by start, then in the
    order of the kinds.

    Missing and empty texts have no spans.  Each row is judged by itself, so
    repeated rows stay.  Other columns are ignored.
    """
    return documents.select("doc_id", F.pandas_udf(_find, SPANS)("text").alias("spans"))
