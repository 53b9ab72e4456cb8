WITH cleaned AS (
    SELECT *,
           regexp_replace(replace(regexp_replace(replace(regexp_replace(tanggal_mulai, '^\s+|\s+$', '', 'g'), ' ', 'T'), 'T(\d):', 'T0\1:', 'g'), '/', '-'), '^(\d{1,2})-(\d{1,2})-(\d{4})', '\3-\1-\2') AS s_txt,
           regexp_replace(replace(regexp_replace(replace(regexp_replace(tanggal_selesai, '^\s+|\s+$', '', 'g'), ' ', 'T'), 'T(\d):', 'T0\1:', 'g'), '/', '-'), '^(\d{1,2})-(\d{1,2})-(\d{4})', '\3-\1-\2') AS e_txt
    FROM disposition_log
), timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(s_txt, '\d{4}-\d{1,2}-\d{1,2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?') THEN TRY_CAST(s_txt AS TIMESTAMP) END AS start_ts,
           CASE WHEN regexp_full_match(e_txt, '\d{4}-\d{1,2}-\d{1,2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?') THEN TRY_CAST(e_txt AS TIMESTAMP) END AS end_ts
    FROM cleaned
), daily AS (
    SELECT timkerja_penerima_disposisi, CAST(start_ts AS DATE) AS day,
           count(*) FILTER (WHERE kehadiran_penerima_disposisi IN ('HADIR', 'TIDAK HADIR', 'TANPA KETERANGAN')) AS k,
           count(*) FILTER (WHERE kehadiran_penerima_disposisi = 'HADIR') AS a
    FROM timed WHERE start_ts IS NOT NULL AND timkerja_penerima_disposisi IS NOT NULL
    GROUP BY ALL
), rolled AS (
    SELECT d.timkerja_penerima_disposisi, d.day,
           CAST(sum(o.k) AS BIGINT) AS known, CAST(sum(o.a) AS BIGINT) AS attended
    FROM daily d JOIN daily o
      ON o.timkerja_penerima_disposisi = d.timkerja_penerima_disposisi AND o.day BETWEEN d.day - 29 AND d.day
    GROUP BY d.timkerja_penerima_disposisi, d.day
)
SELECT *, CASE WHEN known > 0 THEN CAST(attended AS DOUBLE) / known END AS rate FROM rolled
