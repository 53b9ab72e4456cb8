WITH cleaned AS (
    SELECT *,
           regexp_replace(replace(regexp_replace(replace(regexp_replace(tanggal_mulai, '^\s+|\s+$', '', 'g'), ' ', 'T'), 'T(\d):', 'T0\1:', 'g'), '/', '-'), '^(\d{1,2})-(\d{1,2})-(\d{4})', '\3-\1-\2') AS s_txt,
           regexp_replace(replace(regexp_replace(replace(regexp_replace(tanggal_selesai, '^\s+|\s+$', '', 'g'), ' ', 'T'), 'T(\d):', 'T0\1:', 'g'), '/', '-'), '^(\d{1,2})-(\d{1,2})-(\d{4})', '\3-\1-\2') AS e_txt
    FROM disposition_log
), timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(s_txt, '\d{4}-\d{1,2}-\d{1,2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?') THEN TRY_CAST(s_txt AS TIMESTAMP) END AS start_ts,
           CASE WHEN regexp_full_match(e_txt, '\d{4}-\d{1,2}-\d{1,2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?') THEN TRY_CAST(e_txt AS TIMESTAMP) END AS end_ts
    FROM cleaned
), copies AS (
    SELECT no, tanggal_naskah, nomor_naskah, asal_naskah, hal, isi_ringkas_surat, tim_kerja_terkait, link_zoom_meeting, tanggal_mulai, tanggal_selesai, keterangan_disposisi, penerima_disposisi, email_penerima_disposisi, timkerja_penerima_disposisi, kehadiran_penerima_disposisi, notulen_penerima_disposisi, keterangan, count(*) AS n FROM disposition_log GROUP BY ALL
), flagged AS (
    SELECT t.*,
           (SELECT n FROM copies c WHERE c.no IS NOT DISTINCT FROM t.no AND c.tanggal_naskah IS NOT DISTINCT FROM t.tanggal_naskah AND c.nomor_naskah IS NOT DISTINCT FROM t.nomor_naskah AND c.asal_naskah IS NOT DISTINCT FROM t.asal_naskah AND c.hal IS NOT DISTINCT FROM t.hal AND c.isi_ringkas_surat IS NOT DISTINCT FROM t.isi_ringkas_surat AND c.tim_kerja_terkait IS NOT DISTINCT FROM t.tim_kerja_terkait AND c.link_zoom_meeting IS NOT DISTINCT FROM t.link_zoom_meeting AND c.tanggal_mulai IS NOT DISTINCT FROM t.tanggal_mulai AND c.tanggal_selesai IS NOT DISTINCT FROM t.tanggal_selesai AND c.keterangan_disposisi IS NOT DISTINCT FROM t.keterangan_disposisi AND c.penerima_disposisi IS NOT DISTINCT FROM t.penerima_disposisi AND c.email_penerima_disposisi IS NOT DISTINCT FROM t.email_penerima_disposisi AND c.timkerja_penerima_disposisi IS NOT DISTINCT FROM t.timkerja_penerima_disposisi AND c.kehadiran_penerima_disposisi IS NOT DISTINCT FROM t.kehadiran_penerima_disposisi AND c.notulen_penerima_disposisi IS NOT DISTINCT FROM t.notulen_penerima_disposisi AND c.keterangan IS NOT DISTINCT FROM t.keterangan) AS copies_n
    FROM timed t
)
SELECT no,
       coalesce(regexp_replace(tanggal_mulai, '^\s+|\s+$', '', 'g'), '') <> '' AND start_ts IS NULL AS bad_start,
       coalesce(regexp_replace(tanggal_mulai, '^\s+|\s+$', '', 'g'), '') = '' AS missing_start,
       coalesce(regexp_replace(tanggal_selesai, '^\s+|\s+$', '', 'g'), '') <> '' AND end_ts IS NULL AS bad_end,
       coalesce(end_ts < start_ts, false) AS end_before_start,
       kehadiran_penerima_disposisi IS NOT NULL AND kehadiran_penerima_disposisi NOT IN ('HADIR', 'TIDAK HADIR', 'TANPA KETERANGAN') AS unknown_status,
       kehadiran_penerima_disposisi IS NULL AS missing_status,
       coalesce(regexp_replace(timkerja_penerima_disposisi, '^\s+|\s+$', '', 'g'), '') = '' AS missing_team,
       coalesce(regexp_replace(penerima_disposisi, '^\s+|\s+$', '', 'g'), '') = '' AS missing_recipient,
       copies_n > 1 AS repeated
FROM flagged
