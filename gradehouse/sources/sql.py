"""DuckDB reference SQL for the source queries, used as expected results in tests."""

from gradehouse.functions.sql import DECODED_TEXT

EXTRACT_PAGES = f"""
    WITH decoded AS (
        SELECT batch_id, path, string_split({DECODED_TEXT}, chr(12)) AS pages
        FROM transcript_files)
    SELECT batch_id, path, generate_subscripts(pages, 1) AS page_no, unnest(pages) AS page_text,
           false AS failed
    FROM decoded
    UNION ALL
    SELECT batch_id, path, 0, NULL, true FROM decoded WHERE pages IS NULL"""

READ_WAREHOUSE = """
    SELECT id_transkrip, nrp, nama_mahasiswa, kode_mk, nama_mk, sks_mk::BIGINT AS sks_mk, tahap_mk,
           tahun::BIGINT AS tahun, semester, huruf_nilai, bobot_nilai::DOUBLE AS bobot_nilai,
           bobot_matkul::DOUBLE AS bobot_matkul, ips::DOUBLE AS ips
    FROM fact_transkrip
    JOIN dim_mahasiswa USING (id_mahasiswa) JOIN dim_matakuliah USING (id_mk)
    JOIN dim_waktu USING (id_waktu) JOIN dim_nilai USING (id_nilai)
    LEFT JOIN fact_prestasi_semester USING (id_mahasiswa, id_waktu)"""
