SELECT no, substr(isi_ringkas_surat, 1, 50) AS title FROM disposition_log
