WITH v AS (
    SELECT kehadiran_penerima_disposisi AS status, count(*) AS "rows"
    FROM disposition_log
    WHERE kehadiran_penerima_disposisi IS NULL OR kehadiran_penerima_disposisi NOT IN ('HADIR', 'TIDAK HADIR', 'TANPA KETERANGAN')
    GROUP BY kehadiran_penerima_disposisi
)
SELECT status, "rows",
       upper(regexp_replace(regexp_replace(status, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS tidy,
       coalesce(upper(regexp_replace(regexp_replace(status, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) IN ('HADIR', 'TIDAK HADIR', 'TANPA KETERANGAN'), false) AS tidy_known
FROM v
