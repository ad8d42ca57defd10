"""Format-preserving pseudonyms for personal data in text.

Card, account and phone numbers, network addresses, tax and social security numbers,
dates, mail addresses and access keys are replaced by other values of the same
format. The replacement is a keyed permutation (a Feistel network) of all values of
that format, so equal values get equal pseudonyms in all documents, different
values stay different, and only the holder of the key can undo it. Numbers with
check digits get valid ones again; dates stay calendar dates.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from carrierlake.llm.stored import with_tasks_importing

ROUNDS = 8
FIRST_DAY = dt.date(1900, 1, 1).toordinal()
DAYS = dt.date(2100, 1, 1).toordinal() - FIRST_DAY

# Characters that are permuted together; longer values are permuted block by block.
BLOCK = 128

_MAIL = re.compile(r"(?<![\w.+%-])[\w.+%-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
_ASSIGNED = re.compile(r"""(?i)(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)["']?\s*[=:]\s*["']?([A-Za-z0-9+/_-]{8,})""")
_KEY = re.compile(r"(?<![0-9A-Za-z])(?=[0-9A-Za-z_-]{19})(?:AKIA[0-9A-Z]{16}|(?:gh[pousr]_|sk-|xox[bp]-)[0-9A-Za-z_-]{16,}"
                  r"|(?=[0-9a-f]{0,39}[a-f])(?=[0-9a-f]{0,39}\d)[0-9a-f]{32,}(?![0-9A-Za-z]))")
_NUMBER = re.compile(
    r"(?<!\d)(?=[\d+(])(?:"
    r"(?P<address>(?:\d{1,3}\.){3}\d{1,3})(?!\.?\d)"
    r"|(?P<year_first>\d{4}([-/.])\d\d?\3\d\d?)(?!\d)"
    r"|(?P<year_last>\d\d?([-/.])\d\d?\5\d{4})(?!\d)"
    r"|(?P<person>\d{3}\.\d{3}\.\d{3}-\d\d)(?!\d)"
    r"|(?P<security>\d{3}-\d\d-\d{4})(?!\d)"
    r"|(?P<card>\d{13,19}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
    r"|(?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,5}[ .-]\d{3,4})(?!\d)"
    r"|(?P<plain_phone>\+\d{9,15})(?!\d))")


class Cipher:
    """Keyed permutations of the integers below any n."""

    def __init__(self, key: bytes):
        self.key = key

    def permute(self, value: int, n: int, kind: str) -> int:
        """The pseudonym of ``value`` among 0 to n - 1; each kind has its own permutation."""
        half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        while True:
            left, right = value >> half, value & mask
            for k in range(ROUNDS):
                left, right = right, left ^ (self._noise(kind, n, k, right) & mask)
            value = left << half | right
            if value < n:  # walk on along the cycle until the value is one of the format
                return value

    def _noise(self, kind: str, n: int, k: int, value: int) -> int:
        text = f"{kind}/{n}/{k}/{value}".encode()
        return int.from_bytes(hashlib.blake2b(text, key=self.key, digest_size=64).digest(), "little")

    def characters(self, text: str, kind: str) -> str:
        """Replace letters by letters of the same case and digits by digits; hexadecimal text stays so."""
        change = self._hexadecimal if kind == "key" and not set(text) - set("0123456789abcdef") else self._mixed
        return "".join(change(text[k:k + BLOCK], f"{kind}{k}" if k else kind) for k in range(0, len(text), BLOCK))

    def _hexadecimal(self, text: str, kind: str) -> str:
        return f"{self.permute(int(text, 16), 16 ** len(text), kind):0{len(text)}x}"

    def _mixed(self, text: str, kind: str) -> str:
        value, n = 0, 1
        radix = [(26, 97) if "a" <= c <= "z" else (26, 65) if "A" <= c <= "Z" else (10, 48) if "0" <= c <= "9"
                 else None for c in text]
        for c, r in zip(text, radix):
            if r:
                value, n = value * r[0] + ord(c) - r[1], n * r[0]
        value = self.permute(value, n, kind)
        out = []
        for c, r in zip(reversed(text), reversed(radix)):
            if r:
                value, digit = divmod(value, r[0])
                c = chr(digit + r[1])
            out.append(c)
        return "".join(reversed(out))


def luhn_digit(digits: str) -> str:
    """The check digit that follows the digits of a card number."""
    doubled = [int(d) * (2 - k % 2) for k, d in enumerate(reversed(digits))]
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def person_digits(nine: str) -> str:
    """The two check digits of a Brazilian personal tax number."""
    digits = nine
    for _ in range(2):
        rest = sum(int(d) * w for d, w in zip(digits, range(len(digits) + 1, 1, -1))) * 10 % 11
        digits += str(rest % 10)
    return digits[9:]


def pseudonymise(text: str, cipher: Cipher) -> tuple[str, int]:
    """The text with pseudonyms, and how many values were replaced."""
    replaced = 0

    def put(change: Callable[[re.Match], str]):
        def one(match: re.Match) -> str:
            nonlocal replaced
            new = change(match)
            replaced += new != match[0]
            return new
        return one

    if "@" in text:
        text = _MAIL.sub(put(lambda m: _mail(m[0], cipher)), text)
    number = put(lambda m: _number(m, cipher))
    parts, done = [], 0

    def hide(start: int, end: int) -> None:
        """Replace the numbers up to ``start`` and the key from there to ``end``."""
        nonlocal replaced, done
        new = _key(text[start:end], cipher)
        replaced += new != text[start:end]
        parts.extend([_NUMBER.sub(number, text[done:start]), new])
        done = end

    for match in _ASSIGNED.finditer(text) if "=" in text or ":" in text else ():
        for key in _KEY.finditer(text, done, match.start()):
            hide(*key.span())
        hide(*match.span(1))
    for key in _KEY.finditer(text, done):
        hide(*key.span())
    return "".join([*parts, _NUMBER.sub(number, text[done:])]), replaced


def _key(key: str, cipher: Cipher) -> str:
    """The pseudonym of a key, assigned or not; a prefix that tells its kind stays."""
    kept = 4 if _KEY.fullmatch(key) and not re.fullmatch("[0-9a-f]+", key) else 0
    return key[:kept] + cipher.characters(key[kept:], "key")


def _mail(mail: str, cipher: Cipher) -> str:
    stem, dot, country = mail.rpartition(".")
    return cipher.characters(stem, "mail") + dot + country


def _number(match: re.Match, cipher: Cipher) -> str:
    """The pseudonym of a number that is valid for its format, else the number itself."""
    kind, text = match.lastgroup, match[0]
    digits = re.sub(r"\D", "", text)
    if kind == "address":
        parts = [int(x) for x in text.split(".")]
        if max(parts) > 255:
            return text
        return ".".join(map(str, cipher.permute(int.from_bytes(bytes(parts), "big"), 1 << 32, kind).to_bytes(4, "big")))
    if kind in ("year_first", "year_last"):
        return _date(text, kind == "year_first", cipher)
    if kind == "person":
        if person_digits(digits[:9]) != digits[9:]:
            return text
        nine = cipher.characters(digits[:9], kind)
        return _refill(text, nine + person_digits(nine))
    if kind == "card":
        if luhn_digit(digits[:-1]) != digits[-1] or len(digits) == 13 and digits[:3] in ("978", "979"):  # book numbers
            return text
        body = cipher.characters(digits[:-1], kind)
        return _refill(text, body + luhn_digit(body))
    if kind == "phone" and text[0] not in "+(" and "(" not in text and not (len(digits) >= 10 and text[-4:].isdigit()):
        return text  # a number written in groups of thousands, say
    if kind in ("phone", "plain_phone"):
        country = len(re.match(r"\+?(\d{0,3})", text)[1]) if kind == "phone" and text[0] == "+" else 0
        return _refill(text, digits[:country] + cipher.characters(digits[country:], "phone"))
    return _refill(text, cipher.characters(digits, kind))


def _date(text: str, year_first: bool, cipher: Cipher) -> str:
    sign = re.search(r"\D", text)[0]
    parts = text.split(sign)
    year, month, day = (int(x) for x in (parts if year_first else reversed(parts)))
    swapped = not year_first and month > 12
    if swapped:
        month, day = day, month
    try:
        number = dt.date(year, month, day).toordinal() - FIRST_DAY
    except ValueError:
        return text
    if not 0 <= number < DAYS:
        return text
    new = dt.date.fromordinal(FIRST_DAY + cipher.permute(number, DAYS, "date"))
    order = (new.year, new.month, new.day) if year_first else (new.month, new.day, new.year) if swapped else (
        new.day, new.month, new.year)
    return sign.join(str(value).zfill(len(part)) for value, part in zip(order, parts))


def _refill(text: str, digits: str) -> str:
    """The text with its digits replaced in order."""
    new = iter(digits)
    return re.sub(r"\d", lambda _: next(new), text)


def pseudonymise_texts(docs: DataFrame, key: bytes) -> DataFrame:
    """Return ``doc_id, text, n_replaced`` for every row of ``docs``.

    ``key`` (1 to 64 bytes) decides the pseudonyms; keep it secret and use it again
    to link values across runs. A null text stays null. Everything outside the
    recognised values stays as it is, and rows are never merged or dropped. Values of any
    length are replaced whole. Repeated rows get equal texts, an empty table gives an
    empty result, and further columns are ignored.
    """
    shared = with_tasks_importing(docs).sparkSession.sparkContext.broadcast(key)

    def scan(batches):
        cipher = Cipher(shared.value)
        for batch in batches:
            found = [(None, 0) if t is None else pseudonymise(t, cipher) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([t for t, _ in found], pa.string()),
                 pa.array([n for _, n in found], pa.int64())], names=["doc_id", "text", "n_replaced"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, text string, n_replaced long")
