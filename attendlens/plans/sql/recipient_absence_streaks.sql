WITH cleaned AS (
    SELECT *,
           regexp_replace(replace(regexp_replace(replace(regexp_replace(tanggal_mulai, '^\s+|\s+$', '', 'g'), ' ', 'T'), 'T(\d):', 'T0\1:', 'g'), '/', '-'), '^(\d{1,2})-(\d{1,2})-(\d{4})', '\3-\1-\2') AS s_txt,
           regexp_replace(replace(regexp_replace(replace(regexp_replace(tanggal_selesai, '^\s+|\s+$', '', 'g'), ' ', 'T'), 'T(\d):', 'T0\1:', 'g'), '/', '-'), '^(\d{1,2})-(\d{1,2})-(\d{4})', '\3-\1-\2') AS e_txt
    FROM disposition_log
), timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(s_txt, '\d{4}-\d{1,2}-\d{1,2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?') THEN TRY_CAST(s_txt AS TIMESTAMP) END AS start_ts,
           CASE WHEN regexp_full_match(e_txt, '\d{4}-\d{1,2}-\d{1,2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?') THEN TRY_CAST(e_txt AS TIMESTAMP) END AS end_ts,
           nullif(lower(regexp_replace(regexp_replace(penerima_disposisi, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS person,
           nullif(regexp_replace(nomor_naskah, '^\s+|\s+$', '', 'g'), '') AS letter
    FROM cleaned
), meetings AS (
    SELECT person, start_ts, NOT bool_or(kehadiran_penerima_disposisi = 'HADIR') AS missed
    FROM timed
    WHERE person IS NOT NULL AND start_ts IS NOT NULL
      AND kehadiran_penerima_disposisi IN ('HADIR', 'TIDAK HADIR', 'TANPA KETERANGAN')
    GROUP BY person, start_ts
), islands AS (
    SELECT *, sum(CASE WHEN missed THEN 0 ELSE 1 END) OVER (PARTITION BY person ORDER BY start_ts) AS island,
           row_number() OVER (PARTITION BY person ORDER BY start_ts DESC) AS from_end
    FROM meetings
), runs AS (
    SELECT person, island, count(*) AS len FROM islands WHERE missed GROUP BY person, island
), last_one AS (
    SELECT person, missed, island FROM islands WHERE from_end = 1
)
SELECT m.person, count(*) AS meetings,
       CAST(coalesce((SELECT max(len) FROM runs r WHERE r.person = m.person), 0) AS INTEGER) AS longest_streak,
       CAST(coalesce((SELECT CASE WHEN l.missed THEN (SELECT len FROM runs r WHERE r.person = l.person AND r.island = l.island) ELSE 0 END
                      FROM last_one l WHERE l.person = m.person), 0) AS INTEGER) AS current_streak
FROM meetings m
GROUP BY m.person
