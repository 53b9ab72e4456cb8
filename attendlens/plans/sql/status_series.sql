WITH counted AS (
    SELECT timkerja_penerima_disposisi, kehadiran_penerima_disposisi, count(*) AS Jumlah
    FROM disposition_log
    WHERE timkerja_penerima_disposisi IS NOT NULL
    GROUP BY timkerja_penerima_disposisi, kehadiran_penerima_disposisi
), totalled AS (
    SELECT *, sum(Jumlah) OVER (PARTITION BY timkerja_penerima_disposisi) AS Total_Disposisi
    FROM counted
)
SELECT kehadiran_penerima_disposisi,
       CAST(row_number() OVER (PARTITION BY kehadiran_penerima_disposisi
                               ORDER BY Total_Disposisi, timkerja_penerima_disposisi) AS INTEGER) AS position,
       timkerja_penerima_disposisi, Jumlah
FROM totalled
ORDER BY kehadiran_penerima_disposisi NULLS LAST, position
