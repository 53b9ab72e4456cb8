WITH timed AS (
    SELECT timkerja_penerima_disposisi, kehadiran_penerima_disposisi,
           CASE WHEN regexp_full_match(t, '\d{4}-\d{1,2}-\d{1,2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?') THEN TRY_CAST(t AS TIMESTAMP) END AS start_ts
    FROM (
        SELECT *, regexp_replace(replace(regexp_replace(replace(regexp_replace(tanggal_mulai, '^\s+|\s+$', '', 'g'), ' ', 'T'), 'T(\d):', 'T0\1:', 'g'), '/', '-'), '^(\d{1,2})-(\d{1,2})-(\d{4})', '\3-\1-\2') AS t
        FROM disposition_log
    )
), monthly AS (
    SELECT timkerja_penerima_disposisi, CAST(date_trunc('month', start_ts) AS DATE) AS month,
           count(*) FILTER (WHERE kehadiran_penerima_disposisi IN ('HADIR', 'TIDAK HADIR', 'TANPA KETERANGAN')) AS known,
           count(*) FILTER (WHERE kehadiran_penerima_disposisi = 'HADIR') AS attended
    FROM timed
    WHERE timkerja_penerima_disposisi IS NOT NULL AND start_ts IS NOT NULL
    GROUP BY ALL
), rated AS (
    SELECT *, CASE WHEN known > 0 THEN CAST(attended AS DOUBLE) / known END AS rate FROM monthly
)
SELECT *, rate - lag(rate) OVER (PARTITION BY timkerja_penerima_disposisi ORDER BY month) AS change
FROM rated
