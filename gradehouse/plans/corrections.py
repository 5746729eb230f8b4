"""Apply grade corrections, which regular loads ignore because they keep the first grade."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gradehouse.plans.announce import announce
from gradehouse.plans.summaries import update_summaries
from gradehouse.quality.drift import find_corrected_facts
from gradehouse.schema import CORRECTIONS, FACTS
from gradehouse.sources.warehouse import Warehouse
from gradehouse.star import Star


def apply_corrections(warehouse: Warehouse, enrolments: DataFrame) -> DataFrame:
    """Update each fact's letter and points from its latest course row, where the letters differ.

    Facts keep their ids, none are inserted, and only the summaries of affected course terms are
    recomputed. Each change is written to ``grade_corrections`` before it is applied, so a rerun
    never loses the old grade. Returns this run's correction records.
    """
    changed_facts = find_corrected_facts(Star(warehouse.read), enrolments)
    corrections = warehouse[CORRECTIONS].upsert(
        changed_facts.withColumns(
            {
                "old_letter": col("stored.huruf_nilai"),
                "old_points": col("bobot_matkul"),
                "new_letter": col("latest.huruf_nilai"),
                "new_points": col("sks_mk") * col("latest.bobot_nilai"),
                "id_nilai": col("latest_id"),
            }
        )
    )
    warehouse[FACTS].upsert(corrections.withColumnRenamed("new_points", "bobot_matkul"))
    update_summaries(warehouse)
    announce(warehouse)
    return corrections
