"""Replace personal data by surrogates of the same type and format.

A found entity is read as a number: each character is a digit in the alphabet
of its class (digits, hexadecimal letters, vowels and consonants of a script in
either case), everything else is template.  A keyed permutation of all numbers
of that template gives the surrogate.  So equal entities get equal surrogates
everywhere, different ones get different ones, and none keeps its value.  First
names are permuted inside the list of their script and gender.  Other names are
found by what stands around them: a title, a phrase of introduction or greeting,
a verb of speech, or an address.

Defined results: a null text stays null; texts without entities are unchanged.
A template that allows one value only, such as a single sign, keeps it.
"""

from __future__ import annotations

import hmac
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: First names by script and gender; surrogates stay in their list.
FIRST_NAMES = (
    "Alice Anna Claire Emma Helen Julia Laura Maria Nora Sarah Sofia Susan".split(),
    "Adam Daniel David James John Lucas Martin Michael Paul Peter Robert Thomas".split(),
    "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    "Алексей Андрей Дмитрий Иван Михаил Николай Павел Сергей".split(),
)
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
             "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
             "äöüáéíóúàèìòùâêîôûåæøœãõëï", "çñšžčćřłśźżğ", "ÄÖÜÁÉÍÓÚÀÈÌÒÙÂÊÎÔÛÅÆØŒÃÕËÏ", "ÇÑŠŽČĆŘŁŚŹŻĞ",
             "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ")
HEX = ("0123456789abcdef", "0123456789ABCDEF")
MIXED_HEX = ("0123456789", "abcdef", "ABCDEF")
KEY_SIGNS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")

_NAMES = "|".join(n for names in FIRST_NAMES for n in names)
_LISTED = {n for names in FIRST_NAMES for n in names}
_UPPER = "[" + "".join(c for c in map(chr, range(0x530)) if c.isupper()) + "]"
_WORD = rf"{_UPPER}(?:[^\W\d_]|['’-](?=[^\W\d_]))++"
_LAST = rf"(?: {_UPPER}\.)?(?: (?:van|von|der|den|de|del|la|da|di|bin|al))* {_WORD}"
_TITLES = (r"(?:Mrs?|Ms|Dr|Prof|Sra?|Mme)\b\.?|Miss|Herrn?|Frau|Monsieur|Madame|Señora?|Господин|Госпожа|Dear|Sincerely,"
           r"|[Rr]egards,|[Mm]y name is|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]e llamo|[Мм]еня зовут|(?:[Nn]ame|Author|Contact):")
_SPEECH = r"(?= (?:said|says|wrote|writes|told|asked|replied|called|sagte|schrieb|a dit|dijo|сказала?)\b| ?[<(][\w.+-]+@)"
#: Beginnings by which the issuers of keys mark them; surrogates keep them.
_KEY_START = (r"AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abeprs]-|(?:sk|pk|rk)_(?:live|test)_|sk-(?:proj-|ant-)?"
              r"|hf_|npm_|eyJ")
KEY_START = re.compile(_KEY_START)
ENTITY = re.compile(
    # all but plain IPv4 addresses start where no letter stands before them, which spares most places the search
    r"(?<![^\W\d_])(?:(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<secret>\b[0-9a-fA-F]{32,}\b"
    rf"|\b(?:{_KEY_START})[\w-]{{16,}}(?:\.[\w-]+)*"
    r"|(?<![\w+/.:-])(?=[A-Za-z+/]*\d)(?=[A-Z\d+/]*[a-z])(?=[a-z\d+/]*[A-Z])[A-Za-z\d+/]{32,}={0,2}(?![\w+/=]))"
    r"|(?P<iban>\b[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b)"
    r"|(?P<ipv6>(?<![\w:.])(?=[a-fA-F:]*\d)(?:(?:[\da-fA-F]{1,4}:){7}[\da-fA-F]{1,4}"
    r"|(?=[\da-fA-F:]*::)(?:[\da-fA-F]{0,4}:){2,7}[\da-fA-F]{0,4})(?![\w:]))"
    r"|(?P<phone>(?<![\w+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d))"
    r"|(?P<number>(?<![\w.,-])\d{3}-\d{2}-\d{4}(?![\w-])|(?<![\w.,-])(?:\d[ -]?){12,18}\d(?![\w-])"
    r"|(?<![\w.,/-])(?:\(\d{2,5}\) ?\d{2,4}(?:[ .-]?\d{2,4}){1,3}|\d{3}[ .-]\d{3}[ .-]\d{4}"
    r"|(?!\d\d?[./-]\d\d?[./-](?:19|20)\d\d)0\d{1,4}[ /.-]\d{2,4}(?:[ .-]?\d{2,4}){2,3}|0\d{2,4}[ /-]\d{5,8})(?![\w-]))"
    rf"|(?P<name>\b(?:{_NAMES})\b(?:{_LAST})?|{_WORD}{_LAST}{_SPEECH})"
    rf"|(?:{_TITLES})\s(?:(?:{_TITLES})\s)?(?P<named>{_WORD}(?:{_LAST})?))"
    r"|(?P<ip>(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d))")


class Surrogates:
    """Keyed replacements for the entities of a text."""

    def __init__(self, key: bytes):
        self.key = key
        self.replace = lru_cache(100_000)(self._replace)

    def _round(self, tag: str, i: int, half: int, mask: int) -> int:
        data = f"{tag}/{i}/{half}".encode()
        out = b"".join(hmac.digest(self.key, bytes([n]) + data, "sha256") for n in range(mask.bit_length() // 256 + 1))
        return int.from_bytes(out) & mask

    def _shuffle(self, x: int, size: int, tag: str, back: bool) -> int:
        """A keyed permutation of 0 to ``size - 1`` (Feistel rounds, repeated until inside), or its inverse."""
        bits = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << bits) - 1
        while True:
            a, b = x >> bits, x & mask
            for i in range(7, -1, -1) if back else range(8):
                a, b = (b ^ self._round(tag, i, a, mask), a) if back else (b, a ^ self._round(tag, i, b, mask))
            x = a << bits | b
            if x < size:
                return x

    def move(self, x: int, size: int, tag: str) -> int:
        """The next number after ``x`` in a keyed order of all numbers below ``size``, so never ``x`` itself."""
        return self._shuffle((self._shuffle(x, size, tag, False) + 1) % size, size, tag, True)

    def reshape(self, text: str, alphabets: tuple[str, ...] = ALPHABETS) -> str:
        """Another text of the same template."""
        classes = [next((a for a in alphabets if c in a), c) for c in text]
        size, x = 1, 0
        for c, a in zip(text, classes):
            x, size = x * len(a) + a.index(c), size * len(a)
        x = self.move(x, size, "".join(a[0] + str(len(a)) for a in classes))
        out = []
        for a in reversed(classes):
            x, digit = divmod(x, len(a))
            out.append(a[digit])
        return "".join(reversed(out))

    def _name(self, text: str) -> str:
        first, blank, last = text.partition(" ")
        if first in _LISTED:
            names = next(n for n in FIRST_NAMES if first in n)
            first = names[self.move(names.index(first), len(names), names[0])]
        else:
            while (first := self.reshape(first)) in _LISTED:
                pass
        return first + blank + (self.reshape(last) if last else "")

    def _replace(self, kind: str, text: str) -> str:
        if kind in ("name", "named"):
            return self._name(text)
        if kind == "email":
            local, _, host = text.partition("@")
            return f"{self.reshape(local)}@{self.reshape(host.rpartition('.')[0])}.{host.rpartition('.')[2]}"
        if kind == "ip":
            parts = [int(p) for p in text.split(".")]
            if max(parts) > 255:
                return self.reshape(text)
            return ".".join(map(str, self.move(int.from_bytes(bytes(parts)), 1 << 32, "ip").to_bytes(4)))
        if kind == "phone":
            country = re.match(r"\+\d{1,3}(?=\D)|\+\d", text)[0]
            return country + self.reshape(text[len(country):])
        if kind == "iban":
            return text[:2] + self.reshape(text[2:], KEY_SIGNS)
        if kind == "ipv6" or kind == "secret" and not text.strip("0123456789abcdefABCDEF"):
            return self.reshape(text, HEX if text.lower() == text else HEX[::-1] if text.upper() == text else MIXED_HEX)
        if kind == "secret":
            start = m[0] if (m := KEY_START.match(text)) else ""
            return start + self.reshape(text[len(start):], KEY_SIGNS)
        return self.reshape(text)

    def apply(self, text: str | None) -> tuple[str | None, int]:
        """The text with surrogates, and how many entities it had."""
        if text is None:
            return None, 0
        return ENTITY.subn(
            lambda m: m.string[m.start():m.start(m.lastgroup)] + self.replace(m.lastgroup, m[m.lastgroup]), text)


def surrogate_text(text: Column, key: str) -> Column:
    """``text`` with all entities replaced, and ``n_entities``."""
    kind = pa.struct([("text", pa.string()), ("n_entities", pa.int64())])
    makers: dict[str, Surrogates] = {}

    @F.arrow_udf("struct<text: string, n_entities: long>")
    def replace(texts: pa.Array) -> pa.Array:
        maker = makers.setdefault(key, Surrogates(key.encode()))
        return pa.array([dict(zip(("text", "n_entities"), maker.apply(t))) for t in texts.to_pylist()], kind)

    return replace(text)


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``doc_id, text, n_entities`` with surrogates in place of personal data."""
    return documents.select("doc_id", surrogate_text(F.col("text"), key).alias("r")).select("doc_id", "r.*")
