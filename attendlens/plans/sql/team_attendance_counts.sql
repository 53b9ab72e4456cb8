WITH counted AS (
    SELECT timkerja_penerima_disposisi, kehadiran_penerima_disposisi, count(*) AS Jumlah
    FROM disposition_log
    WHERE timkerja_penerima_disposisi IS NOT NULL
    GROUP BY timkerja_penerima_disposisi, kehadiran_penerima_disposisi
)
SELECT timkerja_penerima_disposisi, kehadiran_penerima_disposisi, Jumlah,
       CAST(sum(Jumlah) OVER (PARTITION BY timkerja_penerima_disposisi) AS BIGINT) AS Total_Disposisi
FROM counted
ORDER BY Total_Disposisi, timkerja_penerima_disposisi, kehadiran_penerima_disposisi NULLS LAST
