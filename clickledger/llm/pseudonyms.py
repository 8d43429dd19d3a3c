"""Format-preserving pseudonyms for personal data in text.

Every value found is validated, turned into a number within the set of values
of its format, and moved to another number of that set by a keyed Feistel
permutation.  The result has the length and format of the original, and equal
values get equal pseudonyms in every document, so they stay linked.
"""

from __future__ import annotations

import datetime as dt
import re
import secrets
from collections.abc import Iterator
from hashlib import blake2b
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.common import read

KEY_SETTING = "spark.clickledger.pseudonymKey"
ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
DIGITS, HEX, LETTERS = "0123456789", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"

# What each kind of value looks like; the functions below decide whether it is one.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"(?i:token|secret|password|api[_-]?key)\s*[=:]\s*[\"']?[0-9A-Za-z_-]{16,128}",
    "address": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
    "date": r"(?<![\w/.-])(?:\d{4}-\d\d-\d\d|\d\d(?P<mark>[./])\d\d(?P=mark)\d{4})(?:(?=[Tt]\d\d)|(?![\w/-]))",
    "iban": r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})|\(\d{2,4}\))(?:[ .-]?\d{2,4}){2,4}(?!\w)"
             r"|(?<![\w-])\d{3}-\d{3}-\d{4}(?![\w-])",
}
FIND = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
# Card numbers are looked for in what those leave: first as they are printed, whatever numbers stand
# beside them, then with their digits grouped in any other way.
CARDS = tuple(re.compile(rf"(?<!\w)(?P<card>{pattern})(?!\w)") for pattern in (
    r"\d{13,19}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{4}(?:[ -]\d{3}){3}",
    r"\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{4}(?P=gap)\d{1,3}",
    r"\d(?:[ -]?\d){12,18}",
))
USUAL_CARD = re.compile(r"[3-6](?:\D?\d){14,15}")  # how nearly all cards begin, and their length
WORD = re.compile(r"\W*\w+")
MAYBE = re.compile("[0-9@]")  # every value holds one of these


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """Move ``value`` within ``range(size)``; a permutation for each key and kind."""
    half = isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, half)
        for i in range(ROUNDS):
            mixed = blake2b(f"{kind}:{size}:{i}:{right}".encode(), key=key).digest()
            left, right = right, (left + int.from_bytes(mixed, "big")) % half
        value = left * half + right
        if value < size:
            return value


def permute_characters(text: str, key: bytes, kind: str, digits: str = DIGITS, letters: str = LETTERS) -> str:
    """Permute the digits and letters of ``text``; case and all other characters stay in place."""
    sets = [digits if c in digits else letters if c in letters else "" for c in text.lower()]
    value, size = 0, 1
    for c, own in zip(text.lower(), sets):
        if own:
            value, size = value * len(own) + own.index(c), size * len(own)
    if size == 1:
        return text
    value, out = permute(value, size, key, kind), []
    for c, own in zip(reversed(text), reversed(sets)):
        if own:
            value, k = divmod(value, len(own))
            out.append(own[k].upper() if c.isupper() else own[k])
        else:
            out.append(c)
    return "".join(reversed(out))


def _fill(shape: str, digits: str) -> str:
    """Put ``digits`` in place of the digits of ``shape``."""
    rest = iter(digits)
    return "".join(next(rest) if c in DIGITS else c for c in shape)


def luhn_digit(payload: str) -> int:
    """The check digit that makes ``payload`` plus itself a valid card number."""
    doubled = (int(c) * (2 - i % 2) for i, c in enumerate(reversed(payload)))
    return -sum(d - 9 * (d > 9) for d in doubled) % 10


def _card(text: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", text)
    if int(digits[-1]) != luhn_digit(digits[:-1]) or not digits.strip("0"):
        return text
    payload = permute_characters(digits[:-1], key, "card")
    return _fill(text, f"{payload}{luhn_digit(payload)}")


def _iban_remainder(code: str) -> int:
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97


def _iban(text: str, key: bytes) -> str:
    code = text.replace(" ", "")
    if _iban_remainder(code) != 1:
        return text
    account = permute_characters(code[4:], key, "iban")
    code = iter(f"{code[:2]}{98 - _iban_remainder(code[:2] + '00' + account):02d}{account}")
    return "".join(c if c == " " else next(code) for c in text)


# Country codes of one and two digits; all others have three.
COUNTRY = re.compile(
    r"\+(?:1|7|20|27|30|31|32|33|34|36|39|40|41|43|44|45|46|47|48|49|51|52|53|54|55|56|57|58|60|61|62|63|64|65|66"
    r"|81|82|84|86|90|91|92|93|94|95|98|\d{3})|\+\d{1,2}(?=\D)|")


def _phone(text: str, key: bytes) -> str:
    """The country code stays; the other digits move, whatever separates them."""
    country = COUNTRY.match(text).group()
    rest = text[len(country):]
    digits = re.sub(r"\D", "", rest)
    return country + _fill(rest, permute_characters(digits, key, "phone")) if len(digits) >= 7 else text


def _address(text: str, key: bytes) -> str:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return text
    moved = permute(int.from_bytes(bytes(parts), "big"), 2**32, key, "address")
    return ".".join(str(p) for p in moved.to_bytes(4, "big"))


def _date(text: str, key: bytes) -> str:
    for layout in ("%Y-%m-%d",) if "-" in text else tuple(f"{a}{text[2]}{b}{text[2]}%Y" for a, b in (("%d", "%m"), ("%m", "%d"))):
        try:
            day = dt.datetime.strptime(text, layout).toordinal()
        except ValueError:
            continue
        if FIRST_DAY <= day <= LAST_DAY:
            moved = permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date")
            return dt.date.fromordinal(FIRST_DAY + moved).strftime(layout)
    return text


def _email(text: str, key: bytes) -> str:
    name, at, host = text.rpartition("@")
    return permute_characters(name, key, "email") + at + host


def _secret(text: str, key: bytes) -> str:
    value = re.search(r"[0-9A-Za-z_-]+\Z", text).group()
    if not re.search("[0-9]", value):
        return text
    hexadecimal = not set(value.lower()) - set(HEX)
    moved = permute_characters(value, key, "secret", *((HEX, "") if hexadecimal else ()))
    return text[: -len(value)] + moved


CHANGE = {"email": _email, "secret": _secret, "address": _address, "date": _date, "iban": _iban, "phone": _phone, "card": _card}


def _readings(kind: str, text: str) -> Iterator[tuple[int, int]]:
    """Where in a match the value may lie: all of it, or less if words or numbers beside it look like a part of it."""
    yield 0, len(text)
    if kind == "iban":
        yield from ((0, m.start()) for m in reversed(list(re.finditer(" ", text))) if m.start() >= 12)
    elif kind == "card":
        gaps = [m.start() for m in re.finditer("[ -]", text)]
        for start, end in ((0, gaps[-1]), (gaps[0] + 1, len(text)), (gaps[0] + 1, gaps[-1])) if gaps else ():
            if USUAL_CARD.fullmatch(text[start:end]):
                yield start, end


def _cut(text: str, pattern: re.Pattern, key: bytes) -> Iterator[tuple[str, bool]]:
    """The pieces of ``text``, values of ``pattern`` replaced, each with whether it was."""
    done = at = 0
    while found := pattern.search(text, at):
        kind = next(k for k in CHANGE if found.groupdict().get(k) is not None)
        for start, end in _readings(kind, found[0]):
            old = found[0][start:end]
            new = CHANGE[kind](old, key)
            if new != old:
                yield text[done:found.start() + start], False
                yield new, True
                done = at = found.start() + end
                break
        else:
            # Another value may begin within what only looked like one.
            at = found.end() if pattern is CARDS[-1] else WORD.match(text, found.start()).end()
    yield text[done:], False


def pseudonymize(text: str, key: bytes) -> tuple[str, int]:
    """``text`` with its personal values replaced, and how many were."""
    pieces = [(text, False)]
    for pattern in (FIND, *CARDS) if MAYBE.search(text) else ():
        pieces = [new for piece, changed in pieces for new in ([(piece, True)] if changed else _cut(piece, pattern, key))]
    return "".join(piece for piece, _ in pieces), sum(changed for _, changed in pieces)


def with_pseudonyms(docs: DataFrame, key: bytes, column: str = "text") -> DataFrame:
    """Replace personal values in ``docs[column]``; every other column and row stays as it is.

    Replaced are card numbers and IBANs with right check digits (the pseudonym
    has them too), phone numbers, IPv4 addresses (an address of another length
    may come out), real dates of 1900 to 2099, names in e-mail addresses, and
    values assigned to a token, key or password.  Numbers that fail their check
    are left alone.  A null text stays null, an empty one empty.
    """
    return docs.withColumn(column, _rewrite(key)(F.col(column))["text"])


def _rewrite(key: bytes):
    if not 0 < len(key) <= 64:
        raise ValueError("the key takes 1 to 64 bytes")

    @F.pandas_udf("text string, n long")
    def rewrite(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0) if t is None else pseudonymize(t, key) for t in texts], columns=["text", "n"])

    return rewrite


def session_key(spark: SparkSession) -> bytes:
    """The key named in ``spark.clickledger.pseudonymKey``, or a random one for this run.

    Values stay linked between runs only if the setting holds one secret key.
    """
    return (spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)).encode()


def document_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal values replaced, and the number of values replaced."""
    found = read(spark, tables_dir, "documents").select("doc_id", _rewrite(session_key(spark))(F.col("text")).alias("new"))
    return found.select("doc_id", F.col("new.text").alias("text"), F.col("new.n").alias("n_replaced"))
