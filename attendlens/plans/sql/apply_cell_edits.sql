WITH e AS (
    SELECT DISTINCT ON (edit_id) edit_id, no, replace(lower(trim(column_name)), ' ', '_') AS col, new_value, edited_at
    FROM cell_edits
), winners AS (
    SELECT no, col, first(new_value ORDER BY edited_at DESC, edit_id DESC) AS new_value
    FROM e WHERE col IN ('kehadiran_penerima_disposisi', 'notulen_penerima_disposisi', 'tanggal_mulai', 'tanggal_selesai', 'timkerja_penerima_disposisi', 'penerima_disposisi', 'link_zoom_meeting', 'keterangan') AND no IS NOT NULL
    GROUP BY no, col
), wide AS (
    SELECT no,
           bool_or(col = 'kehadiran_penerima_disposisi') AS set_kehadiran_penerima_disposisi, max(new_value) FILTER (WHERE col = 'kehadiran_penerima_disposisi') AS v_kehadiran_penerima_disposisi,
           bool_or(col = 'notulen_penerima_disposisi') AS set_notulen_penerima_disposisi, max(new_value) FILTER (WHERE col = 'notulen_penerima_disposisi') AS v_notulen_penerima_disposisi,
           bool_or(col = 'tanggal_mulai') AS set_tanggal_mulai, max(new_value) FILTER (WHERE col = 'tanggal_mulai') AS v_tanggal_mulai,
           bool_or(col = 'tanggal_selesai') AS set_tanggal_selesai, max(new_value) FILTER (WHERE col = 'tanggal_selesai') AS v_tanggal_selesai,
           bool_or(col = 'timkerja_penerima_disposisi') AS set_timkerja_penerima_disposisi, max(new_value) FILTER (WHERE col = 'timkerja_penerima_disposisi') AS v_timkerja_penerima_disposisi,
           bool_or(col = 'penerima_disposisi') AS set_penerima_disposisi, max(new_value) FILTER (WHERE col = 'penerima_disposisi') AS v_penerima_disposisi,
           bool_or(col = 'link_zoom_meeting') AS set_link_zoom_meeting, max(new_value) FILTER (WHERE col = 'link_zoom_meeting') AS v_link_zoom_meeting,
           bool_or(col = 'keterangan') AS set_keterangan, max(new_value) FILTER (WHERE col = 'keterangan') AS v_keterangan
    FROM winners GROUP BY no
)
SELECT s.no,
       s.tanggal_naskah,
       s.nomor_naskah,
       s.asal_naskah,
       s.hal,
       s.isi_ringkas_surat,
       s.tim_kerja_terkait,
       CASE WHEN w.set_link_zoom_meeting THEN w.v_link_zoom_meeting ELSE s.link_zoom_meeting END AS link_zoom_meeting,
       CASE WHEN w.set_tanggal_mulai THEN w.v_tanggal_mulai ELSE s.tanggal_mulai END AS tanggal_mulai,
       CASE WHEN w.set_tanggal_selesai THEN w.v_tanggal_selesai ELSE s.tanggal_selesai END AS tanggal_selesai,
       s.keterangan_disposisi,
       CASE WHEN w.set_penerima_disposisi THEN w.v_penerima_disposisi ELSE s.penerima_disposisi END AS penerima_disposisi,
       s.email_penerima_disposisi,
       CASE WHEN w.set_timkerja_penerima_disposisi THEN w.v_timkerja_penerima_disposisi ELSE s.timkerja_penerima_disposisi END AS timkerja_penerima_disposisi,
       CASE WHEN w.set_kehadiran_penerima_disposisi THEN w.v_kehadiran_penerima_disposisi ELSE s.kehadiran_penerima_disposisi END AS kehadiran_penerima_disposisi,
       CASE WHEN w.set_notulen_penerima_disposisi THEN w.v_notulen_penerima_disposisi ELSE s.notulen_penerima_disposisi END AS notulen_penerima_disposisi,
       CASE WHEN w.set_keterangan THEN w.v_keterangan ELSE s.keterangan END AS keterangan
FROM disposition_log s LEFT JOIN wide w ON s.no = w.no
