"""Find and mask personal data and secrets in texts.

One pass of an Aho-Corasick automaton finds anchors: at-signs, plus signs, digits, the ``://`` of
addresses and words that announce a secret or an account.  From each anchor a small parser works
out where the item begins and ends, and checks it.  Text without anchors costs nothing more.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import ahocorasick
from pyspark.sql import DataFrame

from aerofeed.llm.columns import append_columns

SPANS = "spans array<struct<kind:string,start:int,end:int>>"

#: Kinds in the order in which spans are listed.
KINDS = "email", "ip", "card", "phone", "login", "secret", "account"

SECRET_WORDS = "token", "secret", "password", "passwd", "api_key", "api-key", "apikey", "access_key"
ACCOUNT_WORDS = "iban", "account", "passport", "ssn", "konto", "compte", "cuenta"

_DIGITS = re.compile(r"[0-9]+")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SCHEME = re.compile(r"[A-Za-z0-9+.-]{1,20}$")
_LOGIN = re.compile(r"://[^\s/?#@:]+(?::[^\s/?#@]*)?@[^\s/?#@]*[^\s/?#@.,;:!\"')]")
_SECRET = re.compile(r"[\"']?\s{0,3}[:=]\s{0,3}[\"']?([A-Za-z0-9_./+=-]{8,})")
_NUMBER = re.compile(r"(?:\s{1,3}(?:no|nr|number|id)\b\.?)?\s{0,3}[:#=]?\s{0,3}([0-9](?:[ -]?[0-9]){5,33})(?![0-9A-Za-z])", re.I)
_IBAN = re.compile(r"[\s:#=]{0,5}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")

#: Where an item lies and whether it passed its check; None if there is none.
Found = tuple[int, int, bool] | None


def passes_luhn(digits: str) -> bool:
    """The check of card numbers: every second digit from the right counts double, by its digit sum."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _email(text: str, at: int, free: int) -> Found:
    start = at
    while start > free and text[start - 1] in _LOCAL_PART:
        start -= 1
    domain = _DOMAIN.match(text, at) if start < at else None
    return domain and (start, domain.end(), True)


def _ip(text: str, at: int, free: int) -> Found:
    found = _IP.match(text, at)
    return found and (at, found.end(), all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in found.groups()))


def _card(text: str, at: int, free: int) -> Found:
    found = _CARD.match(text, at)
    digits = found[0].replace(" ", "").replace("-", "") if found else ""
    return found and (at, found.end(), 13 <= len(digits) <= 19 and passes_luhn(digits))


def _phone(text: str, at: int, free: int) -> Found:
    found = _PHONE.match(text, at)
    return found and (at, found.end(), 9 <= sum(map(str.isdigit, found[0])) <= 15)


def _login(text: str, at: int, free: int) -> Found:
    """An address that names a user, with or without a password."""
    scheme, found = _SCHEME.search(text[max(free, at - 20):at]), _LOGIN.match(text, at)
    return scheme and found and (at - len(scheme[0]), found.end(), True)


def _secret(text: str, at: int, free: int) -> Found:
    """A value with letters and digits, after a word such as ``token`` and an equals sign or colon."""
    found = _SECRET.match(text, at)
    return found and (*found.span(1), any(map(str.isdigit, found[1])) and any(map(str.isalpha, found[1])))


def _account(text: str, at: int, free: int) -> Found:
    """An IBAN with the right check digits, or a number of at least six digits."""
    if found := _IBAN.match(text, at):
        start, end = found.span(1)
        while end - start >= 15:  # capitals that follow may have been taken for a part of it
            compact = text[start:end].replace(" ", "")
            if int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1:
                return start, end, True
            end = max(text.rfind(" ", start, end), start)
    found = _NUMBER.match(text, at)
    return found and (*found.span(1), True)


_PARSERS: dict[str, Callable[[str, int, int], Found]] = {
    "email": _email, "ip": _ip, "card": _card, "phone": _phone, "login": _login, "secret": _secret, "account": _account}


def _anchors() -> ahocorasick.Automaton:
    """Each anchor's text leads to its kinds, and to how far before its last character parsing starts."""
    anchors = ahocorasick.Automaton()
    for digit in "0123456789":
        anchors.add_word(digit, (("ip", "card"), 0))
    for sign, kind in ("@", "email"), ("+", "phone"), ("://", "login"):
        anchors.add_word(sign, ((kind,), len(sign) - 1))
    for words, kind in (SECRET_WORDS, "secret"), (ACCOUNT_WORDS, "account"):
        for word in {form for w in words for form in (w, w.upper(), w.capitalize())}:
            anchors.add_word(word, ((kind,), -1))
    anchors.make_automaton()
    return anchors


def find_spans(anchors: Iterable[tuple[int, tuple]], text: str) -> list[tuple[str, int, int]]:
    """The valid items that start from a text's anchors, by kind and place; those of a kind never overlap."""
    free = dict.fromkeys(KINDS, 0)
    spans, digits_end = [], 0
    for last, (kinds, back) in anchors:
        if kinds[0] == "ip":  # one anchor for each run of digits
            if last < digits_end:
                continue
            digits_end = _DIGITS.match(text, last).end()
        for kind in kinds:
            if last - back >= free[kind] and (found := _PARSERS[kind](text, last - back, free[kind])):
                start, end, valid = found
                free[kind] = end
                if valid:
                    spans.append((kind, start, end))
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each item replaced by its kind in brackets; overlapping items become one."""
    pieces, done = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1:]):
        if start >= done:
            pieces += text[done:start], f"[{kind}]"
        done = max(done, end)
    return "".join([*pieces, text[done:]])


def find_personal_data(docs: DataFrame, text_col: str = "text", mask: bool = False) -> DataFrame:
    """Add ``spans``: the personal data in each text, by kind (in the order of ``KINDS``) and start.

    Spans are in code points, the end exclusive.  With ``mask``, ``masked`` holds the text without
    what was found.  A null text counts as empty.  Other columns stay; those named like a result are
    replaced.
    """

    def start() -> Callable[[list], list]:
        anchors = _anchors()

        def run(texts: list[str | None]) -> list:
            spans = [find_spans(anchors.iter(text), text) if text else [] for text in texts]
            listed = [[dict(zip(("kind", "start", "end"), span)) for span in found] for found in spans]
            return [listed, [masked(t or "", s) for t, s in zip(texts, spans)]] if mask else [listed]
        return run

    return append_columns(docs, text_col, SPANS + ", masked string" * mask, start)
