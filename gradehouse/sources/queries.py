"""Queries that read files and stored tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradehouse.schema import FILES
from gradehouse.sources.tables import cast_to_client_types, read_table
from gradehouse.star import Star

_GRADE_DETAILS = """
    SELECT id_transkrip, nrp, nama_mahasiswa, kode_mk, nama_mk, sks_mk, tahap_mk, tahun, semester,
           huruf_nilai, bobot_nilai, bobot_matkul, ips
    FROM fact_transkrip
    LEFT JOIN fact_prestasi_semester USING (id_mahasiswa, id_waktu)
    JOIN dim_mahasiswa USING (id_mahasiswa)
    JOIN dim_matakuliah USING (id_mk)
    JOIN dim_waktu USING (id_waktu)
    JOIN dim_nilai USING (id_nilai)
"""


def read_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tables as views and return each grade with its dimensions and semester GPA."""
    Star.from_folder(spark, data_dir).register_views()
    return cast_to_client_types(spark.sql(_GRADE_DETAILS))
