"""Synthetic test transcripts. All students, courses and grades are fictional."""

# "Logi ka" and "KalkulusDasar" simulate text extraction errors.
SARI = """NRP / Nama 900023000001 / Sari Contoh
SKS Tempuh / SKS Lulus 16 / 13
Status Normal/Aktif
--- Tahap: Persiapan ---
XY100001 Logi ka dan Himpunan 3 2023/Gs/A A
XY100002 KalkulusDasar 3 2023/Gs/D D
XY100003 Bahasa Inggris 2 2023/Gn/AB AB
Total Sks Tahap Persiapan : 8
IP Tahap Persiapan : 2.75
\f--- Tahap: Sarjana ---
XY100004 Sistem Basis Data 4 2023/Gn/B B
XY100005 Administrasi Basis Data 4 2024/Gs/AB AB
Total Sks Tahap Sarjana : 8
IP Tahap Sarjana : 3.25
IPK 3.00
"""

BUDI = """NRP / Nama 900022000002 / Budi Contoh
SKS Tempuh / SKS Lulus 7 / 7
Status Cuti
--- Tahap: Persiapan ---
XY100001 Logika Lama 4 2023/Gs/B B
XY100002 Kalkulus Dasar 3 2023/Gs/C C
Total Sks Tahap Persiapan : 7
IP Tahap Persiapan : 2.57
IPK 2.57
"""

# Reissued transcript: graduated, the D corrected to a B, one course renamed and one term added.
SARI_REISSUED = (
    SARI.replace("Normal/Aktif", "Lulus")
    .replace("2023/Gs/D D", "2023/Gs/D B")
    .replace("Bahasa Inggris", "Bahasa Asing")
    .replace(
        "Total Sks Tahap Sarjana",
        "XY100006 Etika 2 2024/Gn/A A\nTotal Sks Tahap Sarjana",
    )
)

SINGLE_COURSE_LINE = "XY100001 Logika 3 2023/Gs/A A"


def make_transcript(
    body=SINGLE_COURSE_LINE,
    *,
    nrp="900023000009",
    name="Tono",
    credits="3 / 3",
    status="Cuti",
    gpa="IPK 4",
):
    return (
        f"NRP / Nama {nrp} / {name} SKS Tempuh / SKS Lulus {credits} Status {status} "
        f"--- Tahap: Persiapan --- {body} --- {gpa}\n"
    )


# Each text contains one or two simulated data quality issues.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    make_transcript(""),
    make_transcript(gpa="IPK : 3.00"),
    make_transcript(gpa="IPK 3,50"),
    make_transcript(gpa="IPK ."),
    make_transcript(gpa="IPK .5 ip tahap sarjana : 3."),
    make_transcript(gpa="IPK 9.994 IP Tahap Persiapan:2.125"),
    make_transcript(gpa="IPK 9.995"),
    make_transcript(gpa="IPK " + "9" * 50),
    make_transcript(gpa="IPK 3 IP Tahap Sarjana : 3.2.5"),
    make_transcript(credits="2147483647 / 0003"),
    make_transcript(credits="2147483648 / 3"),
    make_transcript(credits="3 / " + "9" * 30),
    make_transcript(nrp="0" * 21),
    make_transcript(nrp="007", name="", status=""),
    make_transcript(name="\U0001f393" * 100),
    make_transcript(name="X" * 101),
    make_transcript(name="Tono\u00a0\n Contoh\u2003", status="Y" * 50),
    make_transcript("XY100006 Etika 2 A XY100007 Fisika 3 2023/Gs/B B"),
    make_transcript("XY100006 Etika 2 2023/Gs/A XY100007 Fisika 3 2023/Gs/B B"),
    make_transcript("XY100008 Magang; $1 12 2024/Gn/A A XY100009 Tanpa Nilai"),
    make_transcript("XY100003 2023/Gs/AB"),
    make_transcript(
        f"XY100010 {'N' * 201} 3 2021/Gs/A A XY100010 Pendek 2 2021/Gs/B B"
    ),
    make_transcript(
        f"{SINGLE_COURSE_LINE} Tahap: Sarjana {SINGLE_COURSE_LINE}",
        name="\U0001f393" * 40,
    ),
    make_transcript(
        "XY100011 Awal 3 2023/Gs/A Tahap:Sarjana XY100012 Akhir 3 2023/Gn/C C"
    ),
]
