SELECT * FROM disposition_log WHERE penerima_disposisi IS NOT NULL
