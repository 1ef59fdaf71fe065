"""Personal data replaced by pseudonyms of the same form.

Card numbers, phone numbers, dates, network addresses, bank accounts and social
security numbers are recognised by form and then validated: check digits,
calendar, ranges.  A valid value is a number below a known bound, and a
keyed Feistel network permutes the numbers below that bound.  So the same value
always gets the same pseudonym, in every document and in every notation, two
values never share one, and the pseudonym is valid in its turn.  The mailbox
name of an e-mail address is treated letter by letter in the same way.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from secrets import token_hex

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.texts import map_texts, read_table

ROUNDS = 8
#: Environment variable with the secret key. Runs that share it give equal values the same pseudonyms.
KEY_VARIABLE = "PSEUDONYM_KEY"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

_BEFORE, _AFTER = r"(?<![\w.])", r"(?!\w|[.-]\d)"
_CHECKED_AFTER = r"(?!\w|\.\d)"
#: Country codes other than 1, the zero that is only dialled within a country, and a digit with what may part it from the last.
_COUNTRY = (
    r"(?:7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
    r"|2[1-689]\d|3[578]\d|42\d|5[09]\d|6[7-9]\d|8[035789]\d|9[679]\d)"
)
_TRUNK = r"(?:[\x20\xa0]?\(0\))?"
_DIGIT = r"(?:\)?(?:\x20/\x20|[\x20\xa0\u202f./-])?\(?\d)"
#: Characters of an account number, and the countries where it has so many.
ACCOUNT_SIZES = {
    15: "NO", 16: "BE", 18: "DK|FI|FO|GL|NL", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU",
    31: "MT|SC", 32: "LC",
}
_ACCOUNTS = "|".join(rf"(?:{countries})\d\d(?:\x20?[A-Z0-9]){{{size - 4}}}" for size, countries in ACCOUNT_SIZES.items())
#: What may begin at one place, in the order in which it is tried.  A card number comes last, since a
#: tenth of all numbers have a fitting check digit; its usual groups are told from numbers next to it.
FORMS = [
    ("email", r"(?<![\w.%+-])[A-Za-z0-9][A-Za-z0-9._%+-]*+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"),
    ("iban", rf"{_BEFORE}(?=[A-Z]{{2}}\d\d)(?:{_ACCOUNTS}){_CHECKED_AFTER}"),
    ("iban", rf"{_BEFORE}[A-Z]{{2}}\d{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?{_CHECKED_AFTER}"),
    (
        "date",
        rf"{_BEFORE}(?:\d{{4}}(?P<mark>[./-])\d{{1,2}}(?P=mark)\d{{1,2}}|\d{{1,2}}(?P<sign>[./-])\d{{1,2}}(?P=sign)\d{{4}})"
        rf"(?:{_AFTER}|(?=-\d{{1,4}}[./-]\d{{1,2}}[./-]\d))",
    ),
    ("ssn", rf"{_BEFORE}\d{{3}}-\d{{2}}-\d{{4}}{_AFTER}"),
    ("ip", rf"{_BEFORE}\d{{1,3}}(?:\.\d{{1,3}}){{3}}{_AFTER}"),
    ("phone", rf"{_BEFORE}(?:1[\x20.-]?)?(?:\(\d{{3}}\)\x20?|\d{{3}}[\x20.-])\d{{3}}[\x20.-]\d{{4}}{_AFTER}"),
    ("phone", rf"\+(?:1{_DIGIT}{{10}}|3[34]{_TRUNK}{_DIGIT}{{9}})(?!\d)"),
    ("phone", rf"\+{_COUNTRY}{_TRUNK}{_DIGIT}{{7,12}}(?!\d|[.-]\d)"),
    ("phone", rf"\+{_COUNTRY}{_TRUNK}{_DIGIT}{{7,12}}(?!\d)"),
    ("phone", r"\(\d{3}\)\x20?\d{3}[\x20.-]\d{4}(?!\d)"),
    ("card", rf"{_BEFORE}(?:\d{{13,19}}|\d{{4}}(?:[\x20-]\d{{4}}){{3}}|\d{{4}}[\x20-]\d{{6}}[\x20-]\d{{4,5}}){_CHECKED_AFTER}"),
    ("card", rf"{_BEFORE}\d{{4}}(?:(?:[\x20-]\d{{4}}){{2,3}}[\x20-]\d{{1,3}}|(?:[\x20-]\d{{3}}){{3}}){_CHECKED_AFTER}"),
    # Any other groups, if no further number adjoins and no usual groups follow within.
    (
        "card",
        rf"{_BEFORE}(?<!\d[\x20-])(?!(?:\d+[\x20-])+(?:\d{{13}}|\d{{4}}(?:[\x20-]\d{{4}}){{3}}|\d{{4}}[\x20-]\d{{6}}[\x20-]\d{{4}}))"
        rf"\d(?:[\x20-]?\d){{12,18}}(?![\x20-]\d){_CHECKED_AFTER}",
    ),
]
PLACE = re.compile(f"{FORMS[0][1]}|(?=[+(0-9A-Z])(?:{'|'.join(form for _, form in FORMS[1:])})")
FORMS = [(kind, re.compile(form)) for kind, form in FORMS]
ABROAD = re.compile(rf"\+({_COUNTRY}){_TRUNK}")
DIGIT = re.compile(r"[0-9]")


class Permutation:
    """A keyed permutation of the numbers below any bound."""

    def __init__(self, key: str):
        self.key = blake2b(key.encode(), digest_size=32).digest()

    def _mask(self, label: str, step: int, half: int) -> int:
        return int.from_bytes(blake2b(f"{label}:{step}:{half}".encode(), key=self.key, digest_size=16).digest(), "big")

    def apply(self, number: int, bound: int, label: str, backwards: bool = False) -> int:
        """The number's partner below ``bound``; ``label`` keeps kinds of values apart."""
        if bound < 2:
            return number
        side = int(bound**0.5)
        while side * side < bound:
            side += 1
        while True:  # the network permutes side * side numbers; walk on until one is below the bound
            left, right = divmod(number, side)
            for step in reversed(range(ROUNDS)) if backwards else range(ROUNDS):
                if backwards:
                    left, right = (right - self._mask(label, step, left)) % side, left
                else:
                    left, right = right, (left + self._mask(label, step, right)) % side
            number = left * side + right
            if number < bound:
                return number


def luhn_digit(digits: str) -> str:
    """Check digit of a card number that lacks it."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def iban_remainder(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


def in_form(form: str, characters: str) -> str:
    """``characters`` in the places that letters and digits have in ``form``."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in form)


class Pseudonyms:
    """Finds and replaces personal data in one text."""

    def __init__(self, key: str):
        self.permutation = Permutation(key)
        self.replacement = lru_cache(1 << 16)(self._replacement)

    def _mixed(self, values: Sequence[tuple[int, int, int]], label: str) -> list[int]:
        """Permute several numbers, each with its lowest value and its number of values, as one."""
        number, bound = 0, 1
        for value, lowest, count in values:
            number, bound = number * count + value - lowest, bound * count
        number = self.permutation.apply(number, bound, label)
        out = []
        for _, lowest, count in reversed(values):
            number, rest = divmod(number, count)
            out.append(rest + lowest)
        return out[::-1]

    def card(self, text: str) -> str | None:
        digits = re.sub(r"\D", "", text)
        if digits[0] == "0" or luhn_digit(digits[:-1]) != digits[-1]:
            return None
        size = len(digits) - 2
        body = digits[0] + str(self.permutation.apply(int(digits[1:-1]), 10**size, f"card{size}{digits[0]}")).zfill(size)
        return in_form(text, body + luhn_digit(body))

    def phone(self, text: str) -> str:
        """Any digits will do: texts also give numbers that no number plan has assigned."""
        abroad = ABROAD.match(text)
        head = abroad[0] if abroad else ""
        digits = re.sub(r"\D", "", text[len(head) :])
        size = len(digits) if abroad else 10
        label = f"phone{abroad[1]}:{size}" if abroad else "phone"
        local = self.permutation.apply(int(digits[-size:]), 10**size, label)
        return head + in_form(text[len(head) :], f"{digits[:-size]}{local:0{size}}")

    def date(self, text: str) -> str | None:
        parts = [int(x) for x in re.split(r"\D", text)]
        year_first = text[:4].isdigit()
        year, month, day = parts if year_first else (parts[2], parts[1], parts[0])
        swapped = not year_first and month > 12
        if swapped:
            month, day = day, month
        try:
            number = date(year, month, day).toordinal()
        except ValueError:
            return None
        if not FIRST_DAY <= number <= LAST_DAY:
            return None
        moved = date.fromordinal(self._mixed([(number, FIRST_DAY, LAST_DAY - FIRST_DAY + 1)], "date")[0])
        mark = re.search(r"\D", text)[0]
        if year_first:
            return moved.isoformat().replace("-", mark)
        first, second = (moved.month, moved.day) if swapped else (moved.day, moved.month)
        return f"{first:02}{mark}{second:02}{mark}{moved.year}"

    def ssn(self, text: str) -> str | None:
        area, group, serial = map(int, text.split("-"))
        if area in (0, 666) or area > 899 or not group or not serial:
            return None
        area, group, serial = self._mixed([(area - (area > 666), 1, 898), (group, 1, 99), (serial, 1, 9999)], "ssn")
        return f"{area + (area >= 666):03}-{group:02}-{serial:04}"

    def ip(self, text: str) -> str | None:
        parts = [int(x) for x in text.split(".")]
        if max(parts) > 255 or any(len(x) > 1 and x[0] == "0" for x in text.split(".")):
            return None
        return ".".join(map(str, self._mixed([(x, 0, 256) for x in parts], "ip")))

    def iban(self, text: str) -> str | None:
        bare = text.replace(" ", "")
        if not 15 <= len(bare) <= 34 or iban_remainder(bare) != 1:
            return None
        body = bare[:4] + self._characters(bare[4:], "iban" + bare[:2])
        return in_form(text, f"{body[:2]}{98 - iban_remainder(body[:2] + '00' + body[4:]):02}{body[4:]}")

    def email(self, text: str) -> str:
        name, _, domain = text.rpartition("@")
        return f"{self._characters(name, 'email@' + domain.lower())}@{domain}"

    def _characters(self, text: str, label: str) -> str:
        """Letters become letters of the same case and digits digits, permuted together."""
        places = [c for c in text if c.isascii() and c.isalnum()]
        values = [(int(c), 0, 10) if c.isdigit() else (LETTERS.index(c.lower()), 0, 26) for c in places]
        moved = self._mixed(values, label)
        new = (str(v) if c.isdigit() else LETTERS[v].upper() if c.isupper() else LETTERS[v] for c, v in zip(places, moved))
        return in_form(text, "".join(new))

    def _replacement(self, kind: str, text: str) -> str | None:
        return getattr(self, kind)(text)

    def _read(self, text: str, start: int) -> tuple[str, int, str] | None:
        """Kind, end and pseudonym of the valid value that begins at a place, if there is one."""
        for kind, form in FORMS:
            found = form.match(text, start)
            while found:
                new = self.replacement(kind, found[0])
                if new is not None:
                    return kind, found.end(), new
                # Words after an account number look like a part of it.
                space = text.rfind(" ", start, found.end()) if kind == "iban" else -1
                found = form.match(text, start, space) if space > start else None
        return None

    def replace(self, text: str) -> tuple[str, list[tuple[int, int, str]]]:
        """The text with pseudonyms, and (start, end, kind) of what was replaced in the given text."""
        if "@" not in text and not DIGIT.search(text):
            return text, []
        out, found, at, seen = [], [], 0, 0
        while place := PLACE.search(text, seen):
            start = place.start()
            value = self._read(text, start)
            if value is None:
                seen = start + 1
                continue
            kind, end, new = value
            out += [text[at:start], new]
            found.append((start, end, kind))
            at = seen = end
        return "".join([*out, text[at:]]), found


def pseudonymise(documents: DataFrame, key: str, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, ``text`` with pseudonyms, and ``replaced`` as "kind:start:end" in the given text.

    A missing text stays missing.  Values that fail validation stay as they are.
    Spans count code points.
    """

    def prepare() -> Callable[[str], tuple]:
        own = Pseudonyms(key)

        def of_text(text: str) -> tuple:
            new, found = own.replace(text)
            return new, [f"{kind}:{start}:{end}" for start, end, kind in found]

        return of_text

    kept = [c for c in keep if c != "text"]
    flagged = documents.withColumn("_missing", F.col("text").isNull())
    mapped = map_texts(flagged, prepare, [("text", pa.string()), ("replaced", pa.list_(pa.string()))], [*kept, "_missing"])
    return mapped.withColumn("text", F.when(~F.col("_missing"), F.col("text"))).select(*kept, "text", "replaced")


def secret_key() -> str:
    """The key from the environment, or a random one, with which values are linked within one run only."""
    return os.environ.get(KEY_VARIABLE) or token_hex(32)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return pseudonymise(read_table(spark, folder, "documents"), secret_key())
