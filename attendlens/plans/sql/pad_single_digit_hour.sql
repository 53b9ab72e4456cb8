SELECT no, tanggal_mulai, regexp_replace(replace(tanggal_mulai, ' ', 'T'), 'T(\d):', 'T0\1:', 'g') AS padded FROM disposition_log
