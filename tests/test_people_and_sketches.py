"""Jobs without reference SQL, checked against brute force, error bounds or held-out accuracy."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

from attendlens.operators.graph import star_components
from attendlens.operators.streaks import day_summaries, fold_days
from attendlens.plans import approx, people
from attendlens.sources.tables import read_sheet


def person_of(name):
    if name is None:
        return None
    key = re.sub(r"\s+", " ", name.strip()).lower()
    return key or None


def letter_of(number):
    if number is None:
        return None
    return number.strip() or None


def test_components_match_union_find(spark, medium):
    got = {r.person: (r.component, r.size) for r in people.coassignment_components(spark, medium).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in read_sheet(spark, medium).select("penerima_disposisi", "nomor_naskah").collect():
        p, l = person_of(r[0]), letter_of(r[1])
        if p and l:
            a, b = find(("p", p)), find(("l", l))
            if a != b:
                parent[a] = b
    groups = defaultdict(list)
    for node in list(parent):
        if node[0] == "p":
            groups[find(node)].append(node[1])
    expected = {}
    for members in groups.values():
        smallest = min(members, key=lambda s: s.encode("utf-8"))
        for m in members:
            expected[m] = (smallest, len(members))
    assert got == expected


def test_star_components_on_made_up_graph(spark):
    # Two chains, a star around a hub and an isolated edge.
    edges = [(1, 2), (2, 3), (3, 4), (10, 11), (11, 12), (20, 21), (20, 22), (20, 23), (20, 24), (30, 31)]
    df = spark.createDataFrame(edges, "u long, v long")
    got = {r.node: r.component for r in star_components(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 10: 10, 11: 10, 12: 10, 20: 20, 21: 20, 22: 20, 23: 20, 24: 20, 30: 30, 31: 30}


def brute_streaks(meetings):
    out = {}
    by_person = defaultdict(list)
    for person, start, missed in meetings:
        by_person[person].append((start, missed))
    for person, items in by_person.items():
        items.sort()
        run = longest = 0
        for _, missed in items:
            run = run + 1 if missed else 0
            longest = max(longest, run)
        out[person] = (len(items), longest, run)
    return out


def test_streaks_match_brute_force_on_made_up_meetings(spark):
    import datetime as dt

    base = dt.datetime(2025, 3, 3, 8, 0)
    pattern = "MMAMMMAAMMMMAMMAMMMM"
    meetings = []
    for person, shift in (("a", 0), ("b", 3), ("c", 7)):
        for i, flag in enumerate(pattern[shift:] + pattern[:shift]):
            # Several meetings per day, so day chunks and their joins are both exercised.
            meetings.append((person, base + dt.timedelta(hours=5 * i), flag == "M"))
    meetings.append(("d", base, False))
    df = spark.createDataFrame(meetings, "person string, start_ts timestamp_ntz, missed boolean")
    got = {r.person: (r.meetings, r.longest_streak, r.current_streak) for r in fold_days(day_summaries(df)).collect()}
    assert got == brute_streaks(meetings)


def test_distinct_recipients_within_bounds(spark, medium):
    sheet = read_sheet(spark, medium)
    exact = defaultdict(set)
    for r in sheet.select("timkerja_penerima_disposisi", "penerima_disposisi").collect():
        p = person_of(r[1])
        if r[0] is not None and p:
            exact[r[0]].add(p)
    got = {r[0]: r[1] for r in approx.approx_distinct_recipients_per_team(spark, medium).collect()}
    assert set(got) == set(exact)
    for team, people_set in exact.items():
        n = len(people_set)
        if n <= 100:
            assert got[team] == n
        else:
            assert abs(got[team] - n) <= 0.05 * n


def test_duration_quantiles_within_rank_bounds(spark, medium):
    durations = defaultdict(list)
    from attendlens.plans.analytics import meeting_durations

    for r in meeting_durations(read_sheet(spark, medium)).collect():
        durations[r[0]].append(r[1])
    for row in approx.approx_meeting_duration_quantiles(spark, medium).collect():
        values = sorted(durations[row[0]])
        n = len(values)
        assert row.meetings == n
        for q, got in ((0.5, row.p50_minutes), (0.9, row.p90_minutes), (0.99, row.p99_minutes)):
            target = math.ceil(q * n)
            slack = max(1, math.floor(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(abs(rank - target) <= slack for rank in ranks)


def test_top_recipients_exact_and_complete(spark, medium):
    counts = Counter(person_of(r[0]) for r in read_sheet(spark, medium).select("penerima_disposisi").collect())
    counts.pop(None, None)
    got = approx.approx_top_recipients(spark, medium).collect()
    assert [r.rank for r in got] == list(range(1, 21))
    for r in got:
        assert counts[r.person] == r.assignments
    assert got[0].person == counts.most_common(1)[0][0]


def test_identity_resolution_merges_spellings(spark, small):
    got = people.recipient_identity_resolution(spark, small).collect()
    by_key = defaultdict(set)
    for r in got:
        by_key[r.person_key].add(r.name_key)
        assert r.name_key == r.name_key.strip().lower()
        assert "," not in r.name_key
    cells = {r.recipient for r in got}
    assert all(c is not None for c in cells)
    assert sum(r.rows for r in got if ";" not in r.recipient) <= read_sheet(spark, small).count()


def test_identity_resolution_on_made_up_names(spark, tmp_path):
    from attendlens.schema import SHEET_COLUMNS, SHEET_SCHEMA

    # Made-up recipients and addresses: spellings of one person, a joined cell and a namesake
    # linked only through a shared address.
    people_rows = [
        ("Drs. Budi Santoso, M.Si.", "budi@kantor.example"),
        ("budi  santoso ", "BUDI@kantor.example"),
        ("Ir. Budi Santoso", None),
        ("Budi S.", "budi@kantor.example"),
        ("Sari Dewi; Budi Santoso", "sari@kantor.example"),
        ("Sari Dewi", "-"),
        ("Tono", "tono@kantor.example"),
    ]
    rows = []
    for i, (name, email) in enumerate(people_rows, 1):
        values = dict.fromkeys(SHEET_COLUMNS)
        values.update(no=i, penerima_disposisi=name, email_penerima_disposisi=email)
        rows.append(tuple(values[c] for c in SHEET_COLUMNS))
    folder = str(tmp_path)
    spark.createDataFrame(rows, SHEET_SCHEMA).coalesce(1).write.parquet(f"{folder}/disposition_log.parquet")
    got = {(r.recipient, r.name): r.person_key for r in people.recipient_identity_resolution(spark, folder).collect()}
    assert got[("Drs. Budi Santoso, M.Si.", "Drs. Budi Santoso, M.Si.")] == "budi s."
    assert got[("budi  santoso ", "budi  santoso")] == "budi s."
    assert got[("Ir. Budi Santoso", "Ir. Budi Santoso")] == "budi s."
    assert got[("Sari Dewi; Budi Santoso", "Budi Santoso")] == "budi s."
    assert got[("Sari Dewi; Budi Santoso", "Sari Dewi")] == "sari dewi"
    assert got[("Sari Dewi", "Sari Dewi")] == "sari dewi"
    assert got[("Tono", "Tono")] == "tono"


def test_colleagues_with_one_mailbox_stay_apart(spark):
    from attendlens.operators.identity import resolve

    # Made-up names that share an office address, and initials that fit both or one of them.
    mentions = [(name, "kantor@x.example") for name in ("budi santoso", "bambang sutrisno", "b. s.", "bambang s.", "budi t.")]
    found = {r.name_key: r.person_key for r in resolve(spark.createDataFrame(mentions, "name_key string, email string")).collect()}
    assert found == {
        "budi santoso": "budi santoso",
        "bambang sutrisno": "bambang s.",
        "bambang s.": "bambang s.",
        "b. s.": "b. s.",
        "budi t.": "budi t.",
    }
