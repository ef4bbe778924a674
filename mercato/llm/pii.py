"""Finding and redacting personal data in texts.

Regular expressions propose spans, validators confirm them (Luhn for card
numbers, mod-97 for bank accounts, ranges and digit counts for the others), and
words near a span raise or lower its score. Accounts, secrets and card numbers
within longer runs of digits count only from a least score on.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from mercato.llm.slices import mapped_texts

SLICE_BYTES = 1 << 20  # of texts, unpacked at once
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Digit runs are taken whole, so no expression tries the same digits twice.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
CARD_ISSUER = re.compile(r"[3-6]|2[2-7]")
ACCOUNT = re.compile(r"(?<![0-9A-Za-z])([A-Z]{2})[0-9]{2}(?= ?[0-9A-Z])")
# Characters of an account number by country.
ACCOUNT_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO",
        16: "BE",
        18: "DK FI FK FO GL NL SD",
        19: "MK SI",
        20: "AT BA EE KZ LT LU MN XK",
        21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA",
        23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "AO CV GW LY MZ PT ST",
        26: "DZ IR IS TR",
        27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
        28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
        29: "BR EG PS QA UA",
        30: "JO KW MU YE",
        31: "MT SC",
        32: "LC",
        33: "RU",
    }.items()
    for country in countries.split()
}
ACCOUNT_REST = {
    n: re.compile(rf"(?: ?[0-9A-Z]){{{n - 4}}}(?![0-9A-Za-z])") for n in set(ACCOUNT_LENGTHS.values())
}
SECRET_NAME = re.compile(r"(?i)(?:api[_-]?key|secret|token|password|passwd)[\"']?[ \t]*$")
SECRET = re.compile(r"[ \t]*[\"']?([0-9A-Za-z_+/.-]{12,}={0,2})")
NOT_DIGITS = bytes(b for b in range(256) if not 48 <= b <= 57)

# The order in which kinds are reported. ``card_in_run`` is a card number with other
# digits beside it, such as its expiry date.
KINDS = ("email", "ip", "card", "phone", "iban", "secret", "card_in_run")
SCORE = {
    "email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "secret": 0.8, "card_in_run": 0.7,
}
# Kinds confirmed by fixed rules alone. Spans of the others also need LEAST_SCORE.
FIXED_KINDS = KINDS[:4]
LEAST_SCORE = 0.5
NEAR = 40  # characters looked at on either side
SUPPORT = {
    "email": ("mail", "contact", "write", "@"),
    "ip": ("ip", "server", "host", "address", "login"),
    "card": ("card", "visa", "mastercard", "amex", "credit", "cvv"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "whatsapp"),
    "iban": ("iban", "account", "bank", "transfer"),
    "secret": ("key", "auth", "login", "bearer"),
}
SUPPORT["card_in_run"] = SUPPORT["card"]
DOUBT = ("version", "release", "order no", "invoice", "isbn", "serial", "sample", "test data")

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
SPAN_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
)


def luhn(digits: str) -> bool:
    """Whether every second digit from the right, doubled, brings the sum to a multiple of ten."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an account number with its first four characters moved last leaves 1."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def emails(text: str):
    """Spans around each ``@`` that has a local part before and a domain after it."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        start = at
        while domain and start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            yield start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", at + 1)


def accounts(text: str):
    """Account numbers cut to their country's length, whatever words or numbers follow."""
    done = 0
    for m in ACCOUNT.finditer(text):
        if m.start() >= done and m[1] in ACCOUNT_LENGTHS:
            rest = ACCOUNT_REST[ACCOUNT_LENGTHS[m[1]]].match(text, m.end())
            if rest and mod_97((m[0] + rest[0]).replace(" ", "")):
                done = rest.end()
                yield m.start(), done


def cards_in_run(text: str, start: int, end: int):
    """Card numbers made of whole digit groups within a longer run of digits.

    Groups have at least four digits, but the last of 19 digits may be shorter;
    so rows of small numbers are not taken for cards.
    """
    groups = [m.span() for m in DIGITS.finditer(text, start, end)]
    done = start
    for i, (first, _) in enumerate(groups):
        if first < done or not CARD_ISSUER.match(text, first):
            continue
        number = ""
        for a, b in groups[i : i + 5]:
            number += text[a:b]
            if len(number) > 19 or (b - a < 4 and len(number) < 19):
                break
            if len(number) >= 16 and luhn(number):
                done = b
                yield first, done
                break


def secrets(text: str):
    """Long values assigned to names such as ``token`` or ``password``."""
    for sign in "=:":
        at = text.find(sign)
        while at >= 0:
            if SECRET_NAME.search(text[max(0, at - 24) : at]):
                value = SECRET.match(text, at + 1)
                if value and any(c.isdigit() for c in value[1]):
                    yield value.span(1)
            at = text.find(sign, at + 1)


def spans(text: str) -> list[tuple[str, int, int, float]]:
    """All confirmed spans by kind and start, in characters, with their scores."""
    digits = lambda found: re.sub("[^0-9]", "", found)
    has_digits = text.encode().translate(None, NOT_DIGITS)
    out = [("email", *span) for span in emails(text)] if "@" in text else []
    parts = []
    if has_digits:
        for m in ADDRESS.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
                out.append(("ip", *m.span()))
        for m in CARD.finditer(text):
            if 16 <= len(d := digits(m[0])) <= 19 and luhn(d):
                out.append(("card", *m.span()))
            elif len(d) > 16:
                parts += [("card_in_run", *span) for span in cards_in_run(text, *m.span())]
        for m in PHONE.finditer(text):
            if 8 <= len(digits(m[0])) <= 15:
                out.append(("phone", *m.span()))
        out += [("iban", *span) for span in accounts(text)]
        out += sorted(("secret", *span) for span in secrets(text))
        out += parts
    scored = [(kind, a, b, score(text, kind, a, b)) for kind, a, b in out]
    return [s for s in scored if s[0] in FIXED_KINDS or s[3] >= LEAST_SCORE]


def score(text: str, kind: str, start: int, end: int) -> float:
    """The kind's own score, moved by the words around the span."""
    near = (text[max(0, start - NEAR) : start] + " " + text[end : end + NEAR]).lower()
    value = SCORE[kind]
    value += 0.1 * any(word in near for word in SUPPORT[kind])
    value -= 0.3 * any(word in near for word in DOUBT)
    return round(min(1.0, value), 2)


def redacted(text: str) -> str:
    """``text`` with every span replaced by its kind; overlapping spans become one.

    Every card number becomes ``[CARD]``.
    """
    found = sorted((a, b, kind) for kind, a, b, _ in spans(text))
    parts, done = [], 0
    for a, b, kind in found:
        if a >= done:
            parts += [text[done:a], f"[{kind.partition('_')[0].upper()}]"]
        done = max(done, b)
    return "".join([*parts, text[done:]])


def personal_data(text: Column) -> Column:
    """Array of the spans in each text: ``kind, start, end, score``; empty for null.

    ``start`` and ``end`` count characters from 0, the end exclusive.
    """

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "score")
        each = (t.as_py() for t in texts)  # one text in memory at a time
        rows = [[dict(zip(names, s)) for s in spans(t)] if t else [] for t in each]
        return pa.array(rows, SPAN_TYPE)

    return find(text)


def redact(text: Column) -> Column:
    """Each text with its personal data replaced by labels such as ``[EMAIL]``; null stays null."""

    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        return mapped_texts(texts, redacted, SLICE_BYTES)

    # Every kind holds an at sign or a digit; texts without them are not sent to Python.
    possible = text.rlike("[@0-9]")
    return F.when(possible, replace(F.when(possible, text))).otherwise(text)
