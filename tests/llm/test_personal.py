import random
import re

from viewrec.llm.personal import find_personal_data, luhn, mod97, personal_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _confirmed(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": kind != "ip" or all(int(part) <= 255 for part in found.split(".")),
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def test_certain_kinds_match_plain_patterns():
    draw = random.Random(4)
    for _ in range(4000):
        letters = draw.choice(("a@.b -", "19.2 ", "123 -9", "+1 (2)-.9", "a@.1+ 9-"))
        text = "".join(draw.choices(letters, k=draw.randint(0, 60)))
        want = [(kind, *m.span()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text) if _confirmed(kind, m[0])]
        got = [(s["kind"], s["start"], s["end"]) for s in personal_spans(text) if s["kind"] in PLAIN]
        assert got == sorted(want, key=lambda s: s[1])


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB83WEST12345698765432")


def test_context_decides_doubtful_numbers():
    """All numbers here are made up for the test."""
    kinds = {text: [(s["kind"], text[s["start"]:s["end"]]) for s in personal_spans(text)] for text in (
        "call (555) 123-4567", "part (555) 123-4567", "SSN 123-45-6789", "row 123-45-6789",
        "pay to DE89 3704 0044 0532 0130 00 NOW", "DE88370400440532013000", "phone +1 (555) 123-4567")}
    assert list(kinds.values()) == [
        [("local_phone", "(555) 123-4567")], [], [("social_security", "123-45-6789")], [],
        [("iban", "DE89 3704 0044 0532 0130 00")], [], [("phone", "+1 (555) 123-4567")]]
    assert personal_spans("mail a@b.org")[0]["score"] > personal_spans("see a@b.org")[0]["score"]


def test_very_long_texts_take_linear_time():
    for part in ("x", "1", "1 ", "+1 (", "a@", "@a.b", "call 123-456-7890 "):
        personal_spans(part * (300_000 // len(part)))


def test_odd_documents(spark, odd_documents, no_documents):
    assert find_personal_data(no_documents).count() == 0
    rows = find_personal_data(odd_documents).collect()
    assert len(rows) == odd_documents.count() and all(r["spans"] == [] for r in rows)
