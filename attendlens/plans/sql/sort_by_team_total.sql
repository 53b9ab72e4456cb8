WITH counted AS (
    SELECT timkerja_penerima_disposisi, kehadiran_penerima_disposisi, count(*) AS Jumlah
    FROM disposition_log WHERE timkerja_penerima_disposisi IS NOT NULL
    GROUP BY timkerja_penerima_disposisi, kehadiran_penerima_disposisi
), totalled AS (
    SELECT *, CAST(sum(Jumlah) OVER (PARTITION BY timkerja_penerima_disposisi) AS BIGINT) AS Total_Disposisi FROM counted
)
SELECT *, row_number() OVER (ORDER BY Total_Disposisi, timkerja_penerima_disposisi NULLS LAST, kehadiran_penerima_disposisi NULLS LAST) AS position
FROM totalled ORDER BY position
