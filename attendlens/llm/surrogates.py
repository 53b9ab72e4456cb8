"""Personal data replaced by surrogates of the same type, script, gender and format.

Detected are e-mail addresses, IPv4 addresses, phone and card numbers, bank accounts (IBAN),
secrets that are assigned to a name (``token = "..."``), and names after a title such as Mrs or
Herr.  Where a text names a person so, it is searched for other mentions of the name or a part of it.

Every letter and digit moves within its own class (vowels, consonants or digits of its script) by a
distance that depends on a secret key, the type and all characters before it; a common first name
becomes another one of the same gender.  The mapping is therefore one to one: equal entities get
equal surrogates in all documents, whatever their case or separators, and different entities never
meet in one surrogate.  Parts of a name are mapped one by one, so a surname alone becomes that of the
full name.  Every move is at least one step, so no character stays as it was, except letters that
have no others beside them in their script.  Card numbers keep the validity of their check digit,
addresses the number of digits of each part, and phone numbers their country code.

``surrogate_collisions`` checks over a whole corpus that no surrogate stands for two entities, as
separators may still make two alike; ``replace_personal_data`` then goes on to another key derived
from the given one.

Defined results for odd rows: null stays null; texts without personal data stay as they are;
repeated rows get equal texts; an empty table stays empty.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendlens.llm.frames import append_columns, bare
from attendlens.llm.wordarrays import text_slices

#: Titles that come before a name.
TITLES = "Mr Herr Monsieur Señor Sr Bapak Mrs Ms Miss Frau Madame Mme Señora Sra Ibu Dr Prof".split()
#: Common first names by gender.
FIRST_NAMES = {
    "male": "adam ahmad alan alberto alexander andreas anton benjamin bernd bruno carlos charles daniel david diego edward emil eric felix fernando francis frank george hans henri hugo ivan jacques james jan jean john jonas jorge joseph juan karl kevin lars leon louis luis marc mario martin max michael miguel oliver oscar pablo patrick paul pedro peter philip pierre rafael richard robert sam simon stefan thomas tim victor walter william".split(),
    "female": "alice amelie ana andrea angela anna barbara beatrice camille carla carmen caroline catherine charlotte clara claudia diana elena elisabeth emily emma eva fatima franziska gabriela grace hannah helen ines irene isabel jane jennifer julia karen katharina laura lena linda lisa lucia luisa margaret maria marie marta mary monica nadia nicole nina olga paula petra rachel rosa ruth sarah siti sofia sophie susan teresa ursula valerie vera victoria".split(),
}
_LISTED = frozenset(name for names in FIRST_NAMES.values() for name in names)
_TITLE = "|".join(sorted(TITLES, key=len, reverse=True))
ENTITY = re.compile(
    r"(?P<email>[\w.+%-]+@(?:[\w-]+\.)+[^\W\d_]{2,})"
    r"|\b(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)\b\s*[=:]\s*[\"']?(?P<secret>[\w+/=.-]{8,})"
    r"|(?<![\w.])(?P<address>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\w]|\.\d)"
    r"|\b(?P<account>[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?)\b"
    r"|(?<![\w+])(?P<card>\d(?:[ -]?\d){12,18})(?![\w-])"
    r"|(?<!\w)(?P<phone>\+\d{1,3}(?:[ .-]?\(?\d+\)?)(?:[ .-]?\d+)+|\(\d{2,5}\) ?\d{2,}(?:[ .-]?\d+)+|\d{3}-\d{2,4}-\d{4}|\d{3} \d{3} \d{4})(?!\w)"
    rf"|\b(?P<title>{_TITLE})\b\.? (?P<name>[^\W\d_][^\W\d_A-Z]+(?:[ -][^\W\d_a-z][^\W\d_A-Z]+){{0,3}})"
)
#: What every text with an entity holds: a digit, an at sign, a title or the name of a secret.
_HINT = rf"[@\p{{Nd}}]|\b({_TITLE})\b\.? |(?i:token|secret|passw|api[_-]?key|access[_-]?key)"
#: Keys tried before giving up; a second one is hardly ever needed.
KEYS_TRIED = 8
#: Small letters of each script, vowels apart from consonants; a letter moves within its group.
LETTERS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåæèéêëìíîïòóôõöøùúûü", "çñýÿþð", "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
_GROUP = {letter: group for group in (*LETTERS, "0123456789") for letter in group}


@lru_cache(maxsize=100_000)
def group_of(small: str) -> str:
    """The characters that may stand for a small letter or digit; none for other characters.

    Letters outside ``LETTERS`` move among their neighbours of the same kind, digits among those of
    their script."""
    if small in _GROUP or not small.isalnum():
        return _GROUP.get(small, "")
    if small.isdecimal():
        zero = ord(small) - int(small)
        return "".join(map(chr, range(zero, zero + 10)))
    row, kind = ord(small) & ~63, unicodedata.category(small)
    near = [chr(c) for c in range(row, row + 64) if unicodedata.category(chr(c)) == kind and chr(c) not in _GROUP]
    return "".join(c for c in near if len(c.upper()) == 1 and c.upper().lower() == c)


class Surrogates:
    """One-to-one replacements under a secret key."""

    def __init__(self, key: str):
        self.key = key.encode()

    def _step(self, kind: str, before: str, size: int) -> int:
        """A distance from 1 to ``size`` - 1."""
        digest = hmac.new(self.key, f"{kind}|{before}".encode(), hashlib.sha256).digest()
        return 1 + int.from_bytes(digest[:8], "big") % max(1, size - 1)

    def _move(self, kind: str, text: str, group_of: Callable[[str], str] = group_of) -> str:
        """Move every character within its group; others stay and do not count."""
        out, before = [], ""
        for char in text:
            small = char.lower()
            group = group_of(small)
            if small not in group or len(group) < 2:
                out.append(char)
                continue
            moved = group[(group.index(small) + self._step(kind, before, len(group))) % len(group)]
            out.append(moved.upper() if char != small else moved)
            before += small
        return "".join(out)

    def _move_outside(self, kind: str, text: str, taken: Callable[[str], bool]) -> str:
        """Move on until the result is not ``taken``, as ``text`` is not: still one to one."""
        moved = self._move(kind, text)
        while taken(moved):
            moved = self._move(kind, moved)
        return moved

    def of(self, kind: str, value: str) -> str:
        return getattr(self, f"_{kind}", lambda text: self._move(kind, text))(value)

    def _email(self, value: str) -> str:
        """The top-level domain stays, and so do the domains reserved for examples."""
        kept = re.search(r"(?:\.example\.(?:com|net|org)|@example\.(?:com|net|org)|\.[^.]+)$", value, re.I)[0]
        return self._move("email", value[: -len(kept)]) + kept

    def _secret(self, value: str) -> str:
        """Hexadecimal secrets stay hexadecimal, and only they become so."""
        def is_hex(text: str) -> bool:
            return re.fullmatch(r"[0-9a-fA-F]+", text) is not None

        if is_hex(value):
            return self._move("secret", value, lambda c: "0123456789" if c.isdigit() else "abcdef")
        return self._move_outside("secret", value, is_hex)

    def _address(self, value: str) -> str:
        """Leading zeros stay, so that each spelling has a surrogate of its own."""
        parts, before = [], ""
        for part in value.split("."):
            number = part.lstrip("0") or "0"
            low, high = {1: (0, 9), 2: (10, 99), 3: (100, 255)}[len(number)]
            size = high - low + 1
            parts.append(part[: len(part) - len(number)] + str(low + (int(number) - low + self._step("address", before, size)) % size))
            before += f"{part}."
        return ".".join(parts)

    def _phone(self, value: str) -> str:
        code = re.match(r"\+\d", value)
        kept = code[0] if code else ""
        return kept + self._move("phone", value[len(kept) :])

    def _card(self, value: str) -> str:
        """The last digit keeps its distance from the right check digit."""
        digits = [int(c) for c in value if c.isdigit()]
        moved = self._move("card", value[:-1])
        off = (digits[-1] - check_digit(digits[:-1])) % 10
        return moved + group_of(value[-1])[(check_digit([int(c) for c in moved if c.isdigit()]) + off) % 10]

    def _account(self, value: str) -> str:
        return value[:2] + self._move("account", value[2:])

    def _name(self, value: str) -> str:
        """First name and surnames, each mapped for itself; a single name is a surname."""
        parts = re.split(r"([ -])", value)
        return "".join([self._first_name(parts[0]) if len(parts) > 1 else self._surname(parts[0]), *map(self._surname, parts[1:])])

    def _surname(self, name: str) -> str:
        return self._move("name", name)

    def _first_name(self, name: str) -> str:
        for names in FIRST_NAMES.values():
            if name.lower() in names:
                moved = names[(names.index(name.lower()) + self._step("first", "", len(names))) % len(names)]
                return moved.upper() if name.isupper() and len(name) > 1 else moved.capitalize()
        # The last letter of an unlisted name often tells the gender.
        return self._move_outside("first", name[:-1], lambda moved: (moved + name[-1]).lower() in _LISTED) + name[-1]

    def _mentions(self, names: Iterable[str]) -> dict[str, str]:
        """Surrogates of the names and of their parts, as a text may go on to use them."""
        found = {}
        for name in names:
            parts = re.split(r"[ -]", name)
            found |= {part: self._surname(part) for part in parts[1:] or parts}
            if len(parts) > 1:
                found.setdefault(parts[0], self._first_name(parts[0]))
        return found | {name: self._name(name) for name in names if re.search("[ -]", name)}

    def replace(self, text: str) -> tuple[str, list[tuple[str, str, str]]]:
        """The text with surrogates, and (type, original, surrogate) of each entity found."""
        entities = list(ENTITY.finditer(text))
        mentions = self._mentions({m["name"] for m in entities if m["name"]})
        mention = re.compile(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(mentions, key=len, reverse=True)))})(?!\w)") if mentions else None
        out, found, reached = [], [], 0

        def between(start: int, end: int) -> str:
            part = text[start:end]
            if mention is None:
                return part
            found.extend(("name", m[0], mentions[m[0]]) for m in mention.finditer(part))
            return mention.sub(lambda m: mentions[m[0]], part)

        for match in entities:
            kind = match.lastgroup
            surrogate = self.of(kind, match[kind])
            out += [between(reached, match.start(kind)), surrogate]
            found.append((kind, match[kind], surrogate))
            reached = match.end(kind)
        return "".join([*out, between(reached, len(text))]), found


def check_digit(digits: list[int]) -> int:
    """The Luhn digit that makes ``digits`` plus itself valid."""
    doubled = (d if place % 2 else (2 * d - 9 if d > 4 else 2 * d) for place, d in enumerate(reversed(digits)))
    return -sum(doubled) % 10


def plain(value: str) -> str:
    """What stays of an entity without case and separators: equal for equal entities."""
    return re.sub(r"[\s()-]", "", value).lower()


def _candidates(column: pa.Array) -> np.ndarray:
    """Whether each text may hold an entity."""
    return np.asarray(pc.match_substring_regex(pc.fill_null(column, ""), _HINT))


def surrogate_collisions(docs: DataFrame, key: str) -> DataFrame:
    """Surrogates that stand for more than one entity of ``docs`` (text): type, surrogate,
    number of entities.  Entities leave the tasks only as keyed digests."""

    def entities(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        swap = Surrogates(key)
        for part in text_slices(batches):
            texts = part.column("text").filter(pa.array(_candidates(part.column("text")))).to_pylist()
            rows = {(kind, plain(new), hmac.new(swap.key, plain(old).encode(), hashlib.sha256).hexdigest()) for text in texts for kind, old, new in swap.replace(text)[1]}
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in (zip(*rows) if rows else ([], [], []))], ["type", "surrogate", "entity"])

    found = bare(docs, "text").mapInArrow(entities, "type string, surrogate string, entity string").distinct()
    return found.groupBy("type", "surrogate").agg(F.count(F.lit(1)).alias("entities")).where("entities > 1")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``replaced``: type and surrogate of each entity.

    If two entities would share a surrogate, all come from another key that follows from this one.
    """
    keys = (key if turn == 0 else f"{key}#{turn}" for turn in range(KEYS_TRIED))
    key = next((k for k in keys if surrogate_collisions(docs, k).isEmpty()), None)
    if key is None:
        raise ValueError("entities share surrogates under every key that was tried")

    def swap_all(part: pa.RecordBatch) -> dict[str, pa.Array]:
        swap = Surrogates(key)
        texts, rows = part.column("text").to_pylist(), [[] for _ in range(part.num_rows)]
        for place in np.flatnonzero(_candidates(part.column("text"))):
            texts[place], found = swap.replace(texts[place])
            rows[place] = [{"type": kind, "surrogate": new} for kind, _, new in found]
        return {"text": pa.array(texts, pa.string()), "replaced": pa.array(rows, pa.list_(pa.struct([("type", pa.string()), ("surrogate", pa.string())])))}

    return append_columns(docs, swap_all, {"text": "string", "replaced": "array<struct<type:string,surrogate:string>>"})
