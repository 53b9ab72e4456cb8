"""Fixed names, types and lookup values of the disposition sheet."""

from __future__ import annotations

from pyspark.sql import types as T

# The seventeen sheet columns, in sheet order.  Columns bind by position, whatever the
# header of an export says.
SHEET_COLUMNS = [
    "no",
    "tanggal_naskah",
    "nomor_naskah",
    "asal_naskah",
    "hal",
    "isi_ringkas_surat",
    "tim_kerja_terkait",
    "link_zoom_meeting",
    "tanggal_mulai",
    "tanggal_selesai",
    "keterangan_disposisi",
    "penerima_disposisi",
    "email_penerima_disposisi",
    "timkerja_penerima_disposisi",
    "kehadiran_penerima_disposisi",
    "notulen_penerima_disposisi",
    "keterangan",
]

SHEET_SCHEMA = T.StructType(
    [T.StructField("no", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in SHEET_COLUMNS[1:]]
)

# Short names for the columns the reports group and filter on.
NO = "no"
LETTER = "nomor_naskah"
SENDER = "asal_naskah"
SUMMARY = "isi_ringkas_surat"
LINK = "link_zoom_meeting"
START_TEXT = "tanggal_mulai"
END_TEXT = "tanggal_selesai"
RECIPIENT = "penerima_disposisi"
EMAIL = "email_penerima_disposisi"
TEAM = "timkerja_penerima_disposisi"
STATUS = "kehadiran_penerima_disposisi"
MINUTES = "notulen_penerima_disposisi"

# The three attendance statuses the dashboard knows, with their legend colours, in legend
# order: attended, absent, absent without explanation.
STATUS_LEGEND = [
    (1, "HADIR", "#008000"),
    (2, "TIDAK HADIR", "#FFB300"),
    (3, "TANPA KETERANGAN", "#B22222"),
]
HADIR, TIDAK_HADIR, TANPA_KETERANGAN = "HADIR", "TIDAK HADIR", "TANPA KETERANGAN"
KNOWN_STATUSES = [HADIR, TIDAK_HADIR, TANPA_KETERANGAN]

# Columns a cell edit may change; edits naming any other column are rejected.
EDITABLE_COLUMNS = [
    "kehadiran_penerima_disposisi",
    "notulen_penerima_disposisi",
    "tanggal_mulai",
    "tanggal_selesai",
    "timkerja_penerima_disposisi",
    "penerima_disposisi",
    "link_zoom_meeting",
    "keterangan",
]

# The ten schedule columns: sheet column and its display label, in display order.
SCHEDULE_COLUMNS = [
    ("tanggal_naskah", "Tanggal_Naskah"),
    ("nomor_naskah", "Nomor_Naskah"),
    ("asal_naskah", "Asal_Naskah"),
    ("hal", "Hal"),
    ("link_zoom_meeting", "Link_Zoom_Meeting"),
    ("tanggal_mulai", "Tanggal_Mulai"),
    ("tanggal_selesai", "Tanggal_Selesai"),
    ("timkerja_penerima_disposisi", "Tim_Kerja_Penerima_Disposisi"),
    ("kehadiran_penerima_disposisi", "Status_Kehadiran"),
    ("notulen_penerima_disposisi", "Notulen"),
]
SCHEDULE_LABELS = [label for _, label in SCHEDULE_COLUMNS]

# Calendar event columns, in widget order.
EVENT_COLUMNS = ["id", "calendarId", "title", "start", "end", "isAllDay", "category", "location", "body"]
EVENT_BODY_PREFIX = "Disposisi ke: "
EVENT_TITLE_CHARS = 50

# Header of the exported team cross-tab, and the file name users download it under.
MATRIX_CSV_HEADER = ["TIM KERJA", "TOTAL DISPOSISI", "HADIR", "TANPA KETERANGAN", "TIDAK HADIR"]
MATRIX_CSV_FILE = "kehadiran_timker.csv"
