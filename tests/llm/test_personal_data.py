"""Personal data against plain regular expressions.  All names, numbers and secrets are made up for the test."""

import random
import re

from aerofeed.llm.personal_data import _anchors, find_personal_data, find_spans, passes_luhn

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def valid(kind, found):
        digits = re.sub(r"[^0-9]", "", found)
        return {"email": True, "ip": all(int(p) <= 255 for p in found.split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and sum(
                    int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d)))) for k, d in enumerate(reversed(digits))) % 10 == 0,
                "phone": 9 <= len(digits) <= 15}[kind]
    return [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text) if valid(kind, m[0])]


def test_plain_kinds_equal_their_patterns():
    rng = random.Random(13)
    pieces = [*"0123456789", *"...@@++  --()", "a", "B", "é", "٣", "_", "%", "\n", "1.2.3.4", "4111 1111 1111 1111", "+1 (017) 555-7713",
              "a.b@c.de", "256.1.1.1", "001.2.3.4", ".com", "5500-0000-0000-0004", "🎉"]
    anchors, found = _anchors(), 0
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 40)))
        want = plain_spans(text)
        got = [s for s in find_spans(anchors.iter(text), text) if s[0] in PLAIN]
        assert got == want, text
        found += len(want)
    assert found > 10_000


def items(text):
    return [(kind, text[a:b]) for kind, a, b in find_spans(_anchors().iter(text), text)]


def test_secrets_accounts_and_logins():
    assert items('TOKEN = "9233A8ECF7C5" and password: hunter22!') == [("secret", "9233A8ECF7C5"), ("secret", "hunter22")]
    assert items("The secret: information is a token = everything") == []
    assert items("IBAN DE89 3704 0044 0532 0130 00 AND SO ON") == [("account", "DE89 3704 0044 0532 0130 00")]
    assert items("account no. 123-456-78, account of 1999") == [("account", "123-456-78")]
    assert items("see ftp://ann:pw@host.example/x, http://host.example/a@b") == [
        ("email", "pw@host.example"), ("login", "ftp://ann:pw@host.example")]


def test_luhn():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_rows(spark):
    rows = [(1, "é a@b.de 10.0.0.1", "x"), (2, None, None), (3, "", None), (1, "plain text", None), (None, "9" * 100_000, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, SPANS string")
    done = find_personal_data(df, mask=True)
    assert done.columns == ["doc_id", "text", "spans", "masked"]
    got = [([tuple(s) for s in r.spans], r.masked) for r in done.collect()]
    assert got == [([("email", 2, 8), ("ip", 9, 17)], "é [email] [ip]"), ([], ""), ([], ""), ([], "plain text"), ([], "9" * 100_000)]
    assert find_personal_data(df.limit(0)).count() == 0
