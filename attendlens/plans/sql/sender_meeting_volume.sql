WITH k AS (
    SELECT nullif(regexp_replace(asal_naskah, '^\s+|\s+$', '', 'g'), '') AS sender, nullif(regexp_replace(nomor_naskah, '^\s+|\s+$', '', 'g'), '') AS letter, kehadiran_penerima_disposisi AS s
    FROM disposition_log
), g AS (
    SELECT sender, count(DISTINCT letter) AS letters, count(*) AS assignments,
           count(*) FILTER (WHERE s IN ('HADIR', 'TIDAK HADIR', 'TANPA KETERANGAN')) AS known,
           count(*) FILTER (WHERE s = 'HADIR') AS attended
    FROM k WHERE sender IS NOT NULL GROUP BY sender
)
SELECT *, CASE WHEN known > 0 THEN CAST(attended AS DOUBLE) / known END AS attended_share FROM g
