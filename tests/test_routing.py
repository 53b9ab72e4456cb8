"""Team suggestions for letters: what is asked, and hits on held-out letters."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from attendlens.plans.routing import letter_routing_suggestions
from attendlens.schema import SHEET_COLUMNS, SHEET_SCHEMA
from attendlens.sources.tables import read_sheet


def teams_of(spark, folder):
    teams, numbers = defaultdict(set), {}
    for row in read_sheet(spark, folder).select("no", "nomor_naskah", "timkerja_penerima_disposisi").collect():
        letter = (row[1] or "").strip()
        team = " ".join((row[2] or "").split()).lower()
        if letter:
            teams[letter] |= {team} - {"", "-"}
            if row.no is not None:
                numbers[letter] = min(row.no, numbers.get(letter, row.no))
    return teams, numbers


def suggestions(spark, folder):
    found = defaultdict(list)
    for row in sorted(letter_routing_suggestions(spark, folder).collect(), key=lambda r: (r.letter, r.rank)):
        found[row.letter, row.held_out].append(row)
    return found


def test_suggestions_beat_the_usual_teams(spark, medium):
    teams, numbers = teams_of(spark, medium)
    found = suggestions(spark, medium)
    held_out = {letter for letter, own in teams.items() if own and numbers.get(letter, 1) % 5 == 0}
    assert set(found) == {(x, True) for x in held_out} | {(x, False) for x, own in teams.items() if not own}
    for rows in found.values():
        assert [r.rank for r in rows] == [1, 2, 3] and len({r.team for r in rows}) == 3
        assert rows[0].score >= rows[1].score >= rows[2].score
    counts = Counter(team for letter, own in teams.items() if letter not in held_out for team in own)
    usual = {team for team, _ in sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:3]}
    hits = sum(bool(teams[letter] & {r.team for r in found[letter, True]}) for letter in held_out)
    assert hits >= 0.95 * sum(bool(teams[letter] & usual) for letter in held_out)


@pytest.mark.parametrize("learnable", [True, False])
def test_letters_follow_their_subject(spark, tmp_path, learnable):
    # Made-up letters: the subject decides the team, or nobody has a team yet.
    rows = []
    for k in range(1, 120):
        cells = dict.fromkeys(SHEET_COLUMNS)
        team = ["Aset", "Humas", "Data", "Umum"][k % 4] if learnable and k % 7 else None
        cells.update(no=k, nomor_naskah=f"L{k}", hal=f"urusan {['gedung', 'pers', 'angka', 'surat'][k % 4]}", timkerja_penerima_disposisi=team)
        rows.append(tuple(cells.values()))
    spark.createDataFrame(rows, SHEET_SCHEMA).write.parquet(str(tmp_path / "disposition_log.parquet"))
    found = suggestions(spark, str(tmp_path))
    assert bool(found) == learnable
    for (letter, _), (best, *_) in found.items():
        assert best.team == ["aset", "humas", "data", "umum"][int(letter[1:]) % 4]
