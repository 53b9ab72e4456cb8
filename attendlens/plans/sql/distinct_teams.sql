SELECT timkerja_penerima_disposisi, min(no) AS first_no
FROM disposition_log
GROUP BY timkerja_penerima_disposisi
ORDER BY first_no NULLS LAST, timkerja_penerima_disposisi NULLS LAST
