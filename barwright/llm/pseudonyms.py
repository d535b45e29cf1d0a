"""Replace personal data by pseudonyms of the same format.

Card numbers, bank accounts, social security and phone numbers, network and mail
addresses and dates are found by their form and checked (check digits, ranges).
Each is read as a number in the range of its format, permuted there by a keyed
Feistel network, and written in the same form again, check digits included.  The
same value gets the same pseudonym in all documents, however it is spelled there:
with or without spaces, hyphens, brackets or the country's 1 before a phone number.
Different values get different ones; without the key none can be traced back.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

#: Forms of values.  Where two match at one place, the earlier counts.
FORMS = re.compile(
    r"""
    (?P<mail>[A-Za-z0-9][\w.+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})
  | (?P<account>(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?![A-Za-z0-9]))
  | (?P<phone>(?<![\w+])(?:\+?1[ .-]?)?(?:\([0-9]{3}\)[ ]?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}(?![0-9])
      |\+1[ .-]?[0-9]{3}[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])
      |\+(?!1)[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,4}\)?){2,4}(?![0-9]))
  | (?P<address>(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9]))
  | (?P<date>(?<![0-9/.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![0-9/-]))
  | (?P<social>(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-]))
  | (?P<card>(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?P<gap>[ -])[0-9]{4}(?P=gap)[0-9]{4}(?P=gap)[0-9]{4}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9]))
    """,
    re.VERBOSE,
)
#: A text without any of these characters holds none of the forms.
HINT = "[0-9@]"
DATE_FORMS = {"-": "%Y-%m-%d", "/": "%m/%d/%Y", ".": "%d.%m.%Y"}
#: Of dates with slashes that have no such month: the day stands first.
DAY_FIRST = "%d/%m/%Y"
#: Characters of an account number by country, without spaces.
ACCOUNT_LENGTHS = {
    x[:2]: int(x[2:])
    for x in (
        "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 "
        "ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 "
        "LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 PK24 PL28 PS29 PT25 QA29 "
        "RO24 RS22 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20"
    ).split()
}
#: The digits of a country's telephone code, by the ranges in which codes have one or two digits; others have three.
COUNTRY_CODE = re.compile("[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}")


def permute(value: int, size: int, key: bytes, about: bytes) -> int:
    """A keyed permutation of range(size); ``about`` sets apart the permutations of different formats."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    low = (1 << half) - 1
    while True:
        left, right = value >> half, value & low
        for i in range(ROUNDS):
            data = bytes([i]) + about + right.to_bytes(half // 8 + 1, "little")
            mixed = int.from_bytes(blake2b(data, key=key, digest_size=half // 8 + 1).digest(), "little")
            left, right = right, left ^ (mixed & low)
        value = left << half | right
        if value < size:  # else go on until the value is in range again
            return value


def _alphabet(c: str) -> str:
    for letters in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"):
        if c in letters:
            return letters
    return ""


def permute_text(text: str, key: bytes, about: str, fits: Callable[[str], bool] = lambda _: True) -> str:
    """``text`` with its digits and letters permuted within their kind, among the texts that fit.  ``text`` must fit."""
    alphabets = [_alphabet(c) for c in text]
    value, size = 0, 1
    for c, letters in zip(text, alphabets):
        if letters:
            value, size = value * len(letters) + letters.index(c), size * len(letters)
    form = f"{about} {''.join(a[:1] or c for a, c in zip(alphabets, text))}".encode()
    while size > 1:
        value = rest = permute(value, size, key, form)
        out = list(text)
        for i in reversed(range(len(text))):
            if alphabets[i]:
                rest, at = divmod(rest, len(alphabets[i]))
                out[i] = alphabets[i][at]
        if fits(text := "".join(out)):
            return text
    return text


def digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def bare(text: str) -> str:
    """A value's ASCII letters and digits, without what only spaces them out."""
    return "".join(c for c in text if c.isascii() and c.isalnum())


def lower(text: str) -> str:
    """``text`` with small letters for A to Z, character by character."""
    return "".join(c.lower() if c.isascii() else c for c in text)


def spelled_like(new: str, text: str) -> str:
    """``new``, a bare value, with the spacing of ``text``."""
    rest = iter(new)
    return "".join(next(rest) if c.isascii() and c.isalnum() else c for c in text)


def cased_like(new: str, text: str) -> str:
    """``new`` with capital letters where ``text`` has them."""
    return "".join(n.upper() if "A" <= c <= "Z" else n for n, c in zip(new, text))


def luhn(text: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    numbers = [int(c) for c in reversed(digits(text))]
    return (sum(numbers[::2]) + sum(2 * n - 9 * (n > 4) for n in numbers[1::2])) % 10 == 0


def is_card(text: str) -> bool:
    return text[0] != "0" and luhn(text)


def is_social(text: str) -> bool:
    return text[:3] not in ("000", "666") and text[0] != "9" and text[4:6] != "00" and text[7:] != "0000"


def account_check(text: str) -> int:
    """The remainder of an account number by 97; 1 if it is valid."""
    text = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


def leading_account(text: str) -> str:
    """The valid account number that ``text`` begins with, without the words after it; empty if there is none.

    One of its country's length goes before others.
    """
    starts = [text[: m.start()] for m in re.finditer(" |$", text)]
    starts.sort(key=lambda x: (len(x.replace(" ", "")) != ACCOUNT_LENGTHS.get(text[:2]), -len(x)))
    return next((x for x in starts if len(x) >= 12 and account_check(x) == 1), "")


def pseudonym(kind: str, text: str, key: bytes) -> str:
    """The pseudonym of a value, or the value itself if it isn't a valid one of its kind."""
    if kind == "mail":
        name, host = text.rsplit("@", 1)
        new_name, new_host = permute_text(lower(name), key, lower(host)), permute_text(lower(host), key, "host")
        # The reserved last part keeps the pseudonym from being anyone's address.
        return f"{cased_like(new_name, name)}@{cased_like(new_host, host)}.example"
    if kind == "card":
        return spelled_like(permute_text(bare(text), key, kind, is_card), text) if is_card(text) else text
    if kind == "social":
        return permute_text(text, key, kind, is_social) if is_social(text) else text
    if kind == "phone":
        number = digits(text)
        # Without a plus, it is a number of ten digits, with or without the country's 1.
        code = COUNTRY_CODE.match(number)[0] if text[0] == "+" else number[:-10]
        return spelled_like(code + permute_text(number[len(code) :], key, f"+{code or 1}"), text)
    if kind == "account":
        if account_check(text) != 1:
            return text
        number = bare(text)
        new = number[:2] + "00" + permute_text(number[4:], key, number[:2])
        return spelled_like(f"{new[:2]}{98 - account_check(new):02}{new[4:]}", text)
    if kind == "address":
        parts = [int(x) for x in text.split(".")]
        if max(parts) > 255:
            return text
        return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, b"address").to_bytes(4, "big")))
    form = DATE_FORMS[re.sub("[0-9]", "", text)[0]]
    if "/" in text and int(text[:2]) > 12:
        form = DAY_FIRST
    try:
        day = dt.datetime.strptime(text, form).toordinal()
    except ValueError:
        return text
    if not FIRST_DAY <= day <= LAST_DAY:
        return text
    late = dt.date.fromordinal(day).day > 12
    while True:
        day = FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, b"date")
        new = dt.date.fromordinal(day)
        # A day that may pass for a month stays one in every form: where the day stands first, it could not be told otherwise.
        if (new.day > 12) == late:
            return new.strftime(form)


def replace_all(text: str, key: bytes) -> tuple[str, int]:
    """The text with all personal values replaced, and how many there were."""
    parts, done, at, found = [], 0, 0, 0
    while match := FORMS.search(text, at):
        value, at = match[0], match.end()
        kind = next(k for k, v in match.groupdict().items() if v is not None and k != "gap")
        if kind == "account":
            # What follows the number, or the first group if there is none, may begin another value.
            value = leading_account(value)
            at = match.start() + (len(value) or len(match[0].split(" ")[0]))
        out = pseudonym(kind, value, key) if value else value
        if out != value:
            parts += text[done : match.start()], out
            done, found = at, found + 1
    return "".join([*parts, text[done:]]), found


def pseudonymized(text: Column, key: bytes) -> Column:
    """A struct (text, replaced) for a column of texts: the text with pseudonyms, and how many.

    A null text stays null, with 0 replaced; texts without personal data come back
    as they are.  ``key``: 16 to 64 secret bytes; the same key gives the same pseudonyms.
    """

    @F.arrow_udf("text string, replaced int")
    def run(texts: pa.Array) -> pa.Array:
        found = [replace_all(x.as_py(), key) if x.is_valid else (None, 0) for x in texts]
        new, count = [x[0] for x in found], [x[1] for x in found]
        return pa.StructArray.from_arrays([pa.array(new, pa.string()), pa.array(count, pa.int32())], names=["text", "replaced"])

    # Only texts that may hold a value are sent.
    sent = run(F.when(text.rlike(HINT), text))
    return F.struct(F.coalesce(sent["text"], text).alias("text"), sent["replaced"].alias("replaced"))
