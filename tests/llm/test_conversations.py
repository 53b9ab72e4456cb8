"""Shared openings and repairs of conversations, compared with plain versions.

All chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from attendlens.llm.conversations import gather_turns
from attendlens.llm.prefixtrie import prefix_nodes
from attendlens.llm.turnrepair import cheapest_audit, repair_conversations

TURNS = "conv_id long, turns array<struct<turn:long,role:string,text:string>>"


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        own = (len(members[path]) - 1) * len(path[-1][1].split()) if path else 0
        saved[path] = own + sum(saved[c] for c in children[path])
    rows = []
    for path, found in members.items():
        ends = ",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(found), len(path), parent, len(found), len(children[path]), leaves[path], saved[path], digest))
    return rows


@pytest.fixture(params=[True, False], ids=["one range", "many ranges"])
def ranges(spark, request):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, str(request.param).lower())
    yield
    spark.conf.unset(setting)


def test_prefix_nodes_match_a_plain_trie(spark, ranges):
    draw = random.Random(5)
    says = [("user", "one two"), ("assistant", "three"), ("user", ""), ("assistant", "four  five\nsix")]
    conversations = {c: [draw.choice(says) for _ in range(draw.randint(0, 5))] for c in range(300)}
    # A third of all conversations are copies of one.
    conversations |= {c: [says[0], says[1], says[0]] for c in range(1000, 1150)}
    rows = [(c, [(k, *turn) for k, turn in enumerate(turns)]) for c, turns in conversations.items()]
    got = prefix_nodes(spark.createDataFrame(rows, TURNS)).collect()
    assert Counter(map(tuple, got)) == Counter(plain_nodes(conversations))


def test_prefix_nodes_of_odd_rows(spark):
    rows = [(1, None), (2, []), (None, [(0, None, None)]), (4, [(0, "", "")]), (4, [(0, "", "")])]
    found = {r.depth: r for r in prefix_nodes(spark.createDataFrame(rows, TURNS)).collect()}
    assert sorted(found) == [0, 1]
    assert (found[0].conv_id, found[0].n_convs, found[1].conv_id, found[1].n_convs) == (1, 5, 4, 3)
    assert found[1].ends_sha256 == hashlib.sha256(b"4,4").hexdigest()
    assert prefix_nodes(spark.createDataFrame([], TURNS)).count() == 0


def test_gather_turns_orders_nulls_first(spark):
    rows = [(1, 2, "user", "c"), (1, None, "user", "a"), (1, 0, None, "b")]
    (row,) = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [t.text for t in row.turns] == ["a", "b", "c"]


def every_repair(initials, faults):
    """(cost, audit) of all repairs with two inserted turns in one place at most."""
    inserts = [("I" * k, 2 * k, "".join(roles)) for k in range(3) for roles in itertools.product("ua", repeat=k)]
    places = [inserts]
    for initial, fault in zip(initials, faults):
        extra = fault == "truncated"
        edits = [("D", 3, "")]
        if fault not in ("blank", "duplicate"):
            edits += [("K", extra, initial or "?"), ("R", 2 + extra, "u"), ("R", 2 + extra, "a")]
        places += [edits, inserts]
    for chosen in itertools.product(*places):
        if re.fullmatch("(s?(ua)+)?", "".join(roles for _, _, roles in chosen)):
            yield sum(cost for _, cost, _ in chosen), "".join(letters for letters, _, _ in chosen)


def test_cheapest_audit_beats_every_repair():
    draw = random.Random(7)
    for _ in range(60):
        size = draw.randint(0, 3)
        initials = [draw.choice(["s", "u", "a", "u", "a", "t", ""]) for _ in range(size)]
        faults = [draw.choice([None, None, "truncated", "blank"]) for _ in range(size)]
        assert cheapest_audit(initials, faults) == min(every_repair(initials, faults))


def test_repair_counts_faults_and_returns_sound_turns(spark):
    rows = [
        (1, [(0, "user", "Hi."), (1, "assistant", "Yes?"), (1, "assistant", "Yes?"), (4, "user", "And")]),
        (2, [(None, None, None), (None, "user", " \t")]),
        (3, []),
        (4, None),
    ]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 0, 1, 1, 1)
    assert (one.cost, one.audit) == (6, "KKDD")
    text = "user:Hi.\nassistant:Yes?"
    assert one.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert (found[2].blank, found[2].cost, found[2].audit) == (2, 6, "DD")
    for conv_id in (3, 4):
        assert tuple(found[conv_id])[1:] == (0, 0, 0, 0, 0, 0, "", [], hashlib.sha256().hexdigest())


def test_repair_of_a_very_long_conversation():
    cost, audit = cheapest_audit(["u", "a"] * 1000 + ["a"], [None] * 2001)
    assert (cost, audit) == (2, "K" * 2000 + "IK")
