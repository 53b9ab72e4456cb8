"""Cheapest repair of damaged conversations into alternating user and assistant turns.

A sound conversation is empty, or pairs of a user and an assistant turn after at most one system
turn.  Turns may be kept, given the role user or assistant, or deleted, and turns with an empty text
may be inserted.  Blank and repeated turns must go.  The *audit* is the list of edits, one letter
each: K (keep), R (rerole), D (delete), I (insert).

Repairs form an acyclic graph: a state is a place in the conversation and the role that came last,
an edge is an edit.  The worth of a repair is one integer.  Its high digits are the cost, its low
digits are the audit letters in order, in a fixed number of places, with zeros at the end.  So the
smallest integer is the cheapest repair, the first in alphabetical order among equally cheap ones,
and it already spells the audit.  Nothing but ``min`` decides, and no path is stored: going from the
last turn to the first, each state keeps the smallest integer of the repairs that finish from there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from attendlens.llm.frames import bound_batches

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: Digits of the letters, in alphabetical order, and bits of a digit.  Zero is the end.
DIGITS = {"D": 1, "I": 2, "K": 3, "R": 4}
DIGIT_BITS = 3
LETTERS = {digit: letter for letter, digit in DIGITS.items()}

#: Which role may follow a state; states are named by the initial of the role that came last.
START = ""
FOLLOWING = {START: "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = (START, "a")
ROLES = {"u": "user", "a": "assistant"}

SCHEMA = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role:string,text:string>>, repaired_sha256 string"


def faults(turns: Sequence[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text): ``blank``, ``duplicate`` or ``truncated``."""
    found: list[str | None] = []
    seen = set()
    for role, text in turns:
        last = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        if not last:
            found.append("blank")
        elif (role, text) in seen:
            found.append("duplicate")
        else:
            found.append(None if last in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest_audit(initials: Sequence[str], fault: Sequence[str | None]) -> tuple[int, str]:
    """Cost and audit of the best repair of turns with these role initials and faults."""
    # At most two turns are worth inserting in one place: user and assistant.
    low_bits = DIGIT_BITS * (3 * len(initials) + 2)
    first_digit = low_bits - DIGIT_BITS
    mask = (1 << low_bits) - 1

    def before(letter: str, cost: int, rest: int) -> int:
        """The worth of an edit followed by the repair ``rest``."""
        low = rest & mask
        return rest - low + (cost << low_bits) + (DIGITS[letter] << first_digit) + (low >> DIGIT_BITS)

    def allow_inserts(worth: dict[str, int]) -> None:
        # In this order one pass is enough: a pair inserted twice never pays.
        for state in ("u", "a", "s", START):
            inserted = before("I", INSERT_COST, worth["a" if state == "u" else "u"])
            worth[state] = min(inserted, worth.get(state, inserted))

    worth = dict.fromkeys(COMPLETE, 0)
    allow_inserts(worth)
    for initial, wrong in zip(reversed(initials), reversed(fault)):
        extra = TRUNCATED_COST if wrong == "truncated" else 0
        earlier = {}
        for state, following in FOLLOWING.items():
            edits = [before("D", DELETE_COST, worth[state])]
            if wrong not in ("blank", "duplicate"):
                edits += [before("R", REROLE_COST + extra, worth[role]) for role in following if role in ROLES]
                if initial and initial in following:
                    edits.append(before("K", extra, worth[initial]))
            earlier[state] = min(edits)
        worth = earlier
        allow_inserts(worth)
    best = worth[START]
    low = best & mask
    digits = ((low >> shift) & ((1 << DIGIT_BITS) - 1) for shift in range(first_digit, -1, -DIGIT_BITS))
    return best >> low_bits, "".join(LETTERS[d] for d in digits if d)


def apply_audit(turns: Sequence[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired (role, text) turns.  Roles follow from the letters: only a kept turn can be
    the system turn, and the others alternate."""
    repaired: list[tuple[str, str]] = []
    rest = iter(turns)
    state = START
    for letter in audit:
        role, text = (None, "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        if letter != "K":
            role = ROLES["a" if state == "u" else "u"]
        repaired.append((role, text))
        state = role[0]
    return repaired


def _turn_gaps(numbers: Sequence[int | None]) -> int:
    known = {n for n in numbers if n is not None}
    return max(known) - min(known) + 1 - len(known) if known else 0


def _repair(conv_id: int | None, turns: Sequence[dict] | None) -> tuple:
    rows = [(t["role"] or "", t["text"] or "") for t in turns or () if t is not None]
    fault = faults(rows)
    initials = [role[:1] for role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = cheapest_audit(initials, fault)
    repaired = apply_audit(rows, audit)
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode()).hexdigest()
    counts = [fault.count(kind) for kind in ("blank", "duplicate", "truncated")]
    gaps = _turn_gaps([t["turn"] for t in turns or () if t is not None])
    return conv_id, gaps, *counts, illegal, cost, audit, [{"role": r, "text": t} for r, t in repaired], digest


def _repair_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    types = [pa.int64()] * 7 + [pa.string(), pa.list_(turn), pa.string()]
    for batch in batches:
        if batch.num_rows:
            found = zip(*map(_repair, *(batch.column(k).to_pylist() for k in ("conv_id", "turns"))))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(found, types)], names)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each of ``conversations`` (conv_id, ``turns``: array of structs with turn, role
    and text, in order).

    ``gaps`` counts missing turn numbers between the first and the last.  ``blank``, ``duplicate``
    and ``truncated`` count turns by their first fault: no visible character, a role and text seen
    earlier, or no full stop, exclamation or question mark at the end.  ``illegal`` counts
    neighbours whose roles may not follow each other.  ``cost`` and ``audit`` describe the cheapest
    repair, ``repaired`` holds its turns and ``repaired_sha256`` the digest of their lines.

    A turn that is kept or gets a new role costs 1 more if it is truncated.  Odd rows: a null role
    or text counts as empty, and a turn without a role cannot be kept; null turn numbers are no
    gaps; null or empty ``turns`` give zeros, an empty audit and the digest of an empty text.
    """
    bound_batches(conversations.sparkSession)
    return conversations.select("conv_id", "turns").mapInArrow(_repair_batches, SCHEMA)
