SELECT * FROM disposition_log WHERE timkerja_penerima_disposisi IS NOT NULL
