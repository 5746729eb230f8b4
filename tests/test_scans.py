"""Tests for how much data a batch load scans. All students and courses are synthetic."""

import pytest
from gradehouse.plans.load import load_batch
from gradehouse.schema import ENROLMENTS, FACTS, GRADES, HEADERS, REJECTS
from gradehouse.sources.warehouse import create_warehouse
from tests.support.builders import make_enrolment, make_df, header


def count_rows_per_scan(df, column):
    """Execute ``df`` and return sorted row counts for scans of Parquet files with ``column``."""

    def iter_scan_row_counts(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_scan_row_counts(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from iter_scan_row_counts(node.plan())
        elif node.nodeName().startswith("Scan parquet"):
            if column in node.relation().schema().fieldNames():
                yield node.metrics().apply("numOutputRows").value()
        else:
            for index in range(node.children().size()):
                yield from iter_scan_row_counts(node.children().apply(index))

    df.collect()
    return sorted(iter_scan_row_counts(df._jdf.queryExecution().executedPlan()))


def test_empty_parsed_batch_loads_no_rows(spark, tmp_path):
    warehouse = create_warehouse(spark, tmp_path)

    counts = load_batch(
        warehouse, make_df(spark, HEADERS, []), make_df(spark, ENROLMENTS, [])
    )

    assert counts == (0, 0)
    assert warehouse.read(FACTS).isEmpty() and warehouse.read(REJECTS).isEmpty()
