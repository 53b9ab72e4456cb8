SELECT no, 'Disposisi ke: ' || coalesce(timkerja_penerima_disposisi, 'NA') AS body FROM disposition_log
