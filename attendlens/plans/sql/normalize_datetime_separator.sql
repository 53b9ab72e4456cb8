SELECT no, tanggal_mulai, replace(tanggal_mulai, ' ', 'T') AS normalized FROM disposition_log
