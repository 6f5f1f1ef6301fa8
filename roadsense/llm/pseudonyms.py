"""Replace personal data by pseudonyms of the same format.

Phone and card numbers, addresses, dates and secrets are found by pattern and
validated.  Their variable characters are then permuted by a keyed Feistel
network within the format: a digit becomes a digit, a card number keeps a right
check digit and a date stays a date.  As that is a permutation, equal values get
equal pseudonyms in every document and different ones stay apart, while nobody
without the key can tell the value.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import date
from hashlib import blake2b
from math import prod

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

ROUNDS = 8
DIGITS, SMALL, CAPITAL, HEX = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789abcdef"
#: First and last day of the dates that are permuted.
DAYS = (date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal())

#: Data that a phone or card number before it must not run into.
_BYTE = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
OTHER = (rf"(?<![0-9.]){_BYTE}(?:\.{_BYTE}){{3}}(?![0-9.]*[0-9])|(?<![0-9-])(?:19|20)[0-9][0-9]-[0-9][0-9]-[0-9][0-9](?![0-9-])"
         r"|(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
CARD = r"(?<![0-9-])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![ -]?[0-9])"

#: Country calling codes of one and of two digits; all others have three.
SHORT_CODES = """1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58
    60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98""".split()

FOUND = re.compile(rf"""
    (?P<email>(?<![\w.+-])[A-Za-z0-9][\w.+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{{2,}}\b)
  | (?P<access>\bAKIA[A-Z0-9]{{16}}\b)
  | (?P<secret>(?<![^\W_])(?i:password|passwd|token|secret|api_key)\b["']?\s{{0,3}}[=:]\s{{0,3}}["']?[A-Za-z0-9+/_-]{{8,}})
  | (?P<address>(?<![0-9.])[0-9]{{1,3}}(?:\.[0-9]{{1,3}}){{3}}(?![0-9.]*[0-9]))
  | (?P<day>(?<![0-9-])(?:19|20)[0-9][0-9]-[0-9][0-9]-[0-9][0-9](?![0-9-]))
  | (?P<phone>(?<![\w+])\+[0-9]{{1,3}}[ .-]?\(?[0-9]{{2,4}}\)?(?:[ .-]?(?!{OTHER}|{CARD})[0-9]{{2,4}}){{2,4}}(?![0-9]))
  | (?P<social>(?<![0-9-])[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}(?![0-9-]))
  | (?P<local>(?<![\w.+-])(?:\([2-9][0-9]{{2}}\)\ ?|[2-9][0-9]{{2}}-)[2-9][0-9]{{2}}-[0-9]{{4}}(?![\w-]))
  | (?P<card>(?<![0-9-])[0-9](?:[ -]?(?!{OTHER})[0-9]){{12,18}}(?![0-9-]))
""", re.VERBOSE)


def permuted(digits: list[int], sizes: list[int], key: bytes, kind: str) -> list[int]:
    """``digits``, the i-th of them below ``sizes[i]``, under a keyed
    permutation of all such lists; ``kind`` sets apart those of other data."""
    half = (len(sizes) + 1) // 2
    spans = prod(sizes[:half]), prod(sizes[half:])

    def joined(values, radices):
        total = 0
        for value, radix in zip(values, radices, strict=True):
            total = total * radix + value
        return total
    sides = [joined(digits[:half], sizes[:half]), joined(digits[half:], sizes[half:])]
    for turn in range(ROUNDS):
        side = turn % 2
        told = f"{kind}|{turn}|{spans}|{sides[1 - side]}".encode()
        width = 8 + (spans[side].bit_length() + 7) // 8
        drawn = b"".join(blake2b(told, key=key, salt=i.to_bytes(8, "big")).digest() for i in range(width // 64 + 1))
        sides[side] = (sides[side] + int.from_bytes(drawn[:width], "big")) % spans[side]
    out = []
    for value, radices in ((sides[1], sizes[half:]), (sides[0], sizes[:half])):
        for radix in reversed(radices):
            value, digit = divmod(value, radix)
            out.append(digit)
    return out[::-1]


def _spelt(text: str, key: bytes, kind: str, hexadecimal: bool = False) -> str:
    """``text`` with its ASCII letters and digits permuted within their kinds."""
    sets = [next((s for s in ((HEX,) if hexadecimal else (DIGITS, SMALL, CAPITAL)) if c in s), "") for c in text]
    own = [(s.index(c), len(s)) for c, s in zip(text, sets, strict=True) if s]
    new = iter(permuted([v for v, _ in own], [n for _, n in own], key, kind) if own else ())
    return "".join(s[next(new)] if s else c for c, s in zip(text, sets, strict=True))


def _refilled(text: str, digits: list[int]) -> str:
    new = iter(digits)
    return "".join(str(next(new)) if c in DIGITS else c for c in text)


def _check_digit(payload: list[int]) -> int:
    """The digit that makes a card number valid."""
    doubled = [sum(divmod(2 * d, 10)) if i % 2 == 0 else d for i, d in enumerate(reversed(payload))]
    return -sum(doubled) % 10


def _email(text, key):
    name, _, domain = text.rpartition("@")
    return f"{_spelt(name, key, 'email')}@{domain}"


def _access(text, key):
    return text[:4] + _spelt(text[4:], key, "access")


def _secret(text, key):
    value = re.search(r"[A-Za-z0-9+/_-]+$", text)[0]
    if all(c in HEX.upper() for c in value) and value != value.lower():
        new = _spelt(value.lower(), key, "secret", True).upper()
    else:
        new = _spelt(value, key, "secret", all(c in HEX for c in value))
    return text[:-len(value)] + new


def _address(text, key):
    parts = [int(p) for p in text.split(".")]
    return ".".join(map(str, permuted(parts, [256] * 4, key, "address"))) if max(parts) < 256 else None


def _day(text, key):
    try:
        number = date.fromisoformat(text).toordinal()
    except ValueError:
        return None
    first, last = DAYS
    # Two digits need not span the range evenly: draw again until it is met.
    number -= first
    while True:
        high, low = permuted(list(divmod(number, 256)), [(last - first) // 256 + 1, 256], key, "day")
        number = 256 * high + low
        if number <= last - first:
            return date.fromordinal(first + number).isoformat()


def _phone(text, key):
    digits = [int(c) for c in text if c in DIGITS]
    if not 8 <= len(digits) <= 15:
        return None
    number = "".join(map(str, digits))
    country = next((n for n in (1, 2) if number[:n] in SHORT_CODES), 3)
    rest = digits[country:]
    return _refilled(text, digits[:country] + permuted(rest, [10] * len(rest), key, "phone"))


def _local(text, key):
    """A North American number without country code; it stays linked to the
    same number with +1."""
    digits = [int(c) for c in text if c in DIGITS]
    return _refilled(text, permuted(digits, [10] * 10, key, "phone"))


def _social(text, key):
    digits = [int(c) for c in text if c in DIGITS]
    if text[:3] in ("000", "666") or text[0] == "9" or text[4:6] == "00" or text[7:] == "0000":
        return None
    return _refilled(text, permuted(digits, [10] * 9, key, "social"))


def _card(text, key):
    digits = [int(c) for c in text if c in DIGITS]
    if _check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[:1] + permuted(digits[1:-1], [10] * (len(digits) - 2), key, "card")
    return _refilled(text, [*payload, _check_digit(payload)])


#: For each kind of data, its pseudonym, or null if the text isn't valid.
KINDS: dict[str, Callable[[str, bytes], str | None]] = {
    "email": _email, "access": _access, "secret": _secret, "address": _address, "day": _day,
    "phone": _phone, "local": _local, "social": _social, "card": _card}


def _ends(match: re.Match) -> list[int]:
    """Where the data found may end: a phone or card number may have swallowed
    other numbers after it.  Most card numbers have 16 digits."""
    ends = [match.end()]
    if match.lastgroup in ("phone", "card"):
        size = {match.start() + part.end(): sum(c in DIGITS for c in match[0][:part.end()])
                for part in re.finditer(r"[0-9]+", match[0])}
        least = 8 if match.lastgroup == "phone" else 13
        ends = sorted((end for end, n in size.items() if n >= least), reverse=True)
        if match.lastgroup == "card":
            ends.sort(key=lambda end: size[end] != 16)
    return ends


def pseudonymised(text: str | None, key: bytes) -> tuple[str | None, int]:
    """``text`` with pseudonyms, and how many."""
    if not text:
        return text, 0
    count, done, at, out = 0, 0, 0, []
    while match := FOUND.search(text, at):
        start = match.start()
        at = start + 1  # what is refused may hide other data
        for end in _ends(match):
            new = KINDS[match.lastgroup](text[start:end], key)
            if new is not None:
                out += text[done:start], new
                count, done, at = count + 1, end, end
                break
    return "".join(out) + text[done:], count


def pseudonyms(text: Column, key: bytes) -> Column:
    """Struct of ``text`` with personal data replaced and ``replaced``, how
    many values were.  Null stays null.  ``key`` is secret, 64 bytes at most."""
    if not 0 < len(key) <= 64:
        raise ValueError("the key must have 1 to 64 bytes")

    @F.arrow_udf(StructType([StructField("text", StringType()), StructField("replaced", IntegerType())]))
    def convert(texts: pa.Array) -> pa.Array:
        rows = [pseudonymised(t.as_py(), key) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([t for t, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int32())],
            ["text", "replaced"])
    return convert(text)
