WITH picks AS (
    SELECT DISTINCT request_id, p AS pick
    FROM (SELECT request_id, unnest(picks) AS p FROM selection_requests WHERE tab = 'team')
    WHERE p IS NOT NULL
), counted AS (
    SELECT timkerja_penerima_disposisi, kehadiran_penerima_disposisi, count(*) AS Jumlah
    FROM disposition_log WHERE timkerja_penerima_disposisi IS NOT NULL GROUP BY ALL
), totalled AS (
    SELECT *, CAST(sum(Jumlah) OVER (PARTITION BY timkerja_penerima_disposisi) AS BIGINT) AS Total_Disposisi FROM counted
)
SELECT request_id, timkerja_penerima_disposisi, kehadiran_penerima_disposisi, Jumlah, Total_Disposisi
FROM picks JOIN totalled ON pick = timkerja_penerima_disposisi
ORDER BY request_id, Total_Disposisi, timkerja_penerima_disposisi, kehadiran_penerima_disposisi NULLS LAST
