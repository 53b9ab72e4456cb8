WITH legend(ordinal, status, color) AS (
    VALUES (1, 'HADIR', '#008000'), (2, 'TIDAK HADIR', '#FFB300'), (3, 'TANPA KETERANGAN', '#B22222')
)
SELECT CAST(ordinal AS INTEGER) AS ordinal, status, color
FROM legend
WHERE status IN (SELECT kehadiran_penerima_disposisi FROM disposition_log
                 WHERE timkerja_penerima_disposisi IS NOT NULL AND kehadiran_penerima_disposisi IS NOT NULL)
ORDER BY ordinal
