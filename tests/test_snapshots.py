"""Compare term GPA snapshots with hand-computed results and an exact-arithmetic reference."""

import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from gradehouse.operators.snapshots import (
    SNAPSHOT_MEASURES,
    latest_snapshots,
    term_measures,
)
from gradehouse.schema import ENROLMENTS, GRADE_SCALE, GRADES
from tests.support.builders import (
    GRADE_SCALE_ROWS,
    make_enrolment,
    make_df,
    collect_rows,
)


def snapshots(spark, rows):
    measures_df = term_measures(
        make_df(spark, ENROLMENTS, rows), make_df(spark, GRADES, GRADE_SCALE_ROWS)
    )
    return latest_snapshots(measures_df)


GRADE_HISTORIES = {
    "retake": ([[(3, "E")], [(3, "A")]], [(0, 0, 0), (4, 2, 0)]),
    "after a zero": (
        [[(3, "B")], [(3, "E")], [(3, "C")]],
        [(3, 3, 0), (0, 1.5, -3), (2, 1.67, 0)],
    ),
    "thirds": (
        [[(1, "A"), (2, "B")], [(2, "A"), (1, "B")]],
        [(3.33, 3.33, 0), (3.67, 3.5, 0.33)],
    ),
    "unknown letter": ([[(3, "B")], [(3, "T")]], [(3, 3, 0), (0, 1.5, -3)]),
    "no credits": ([[(3, "B")], [(0, "A")]], [(3, 3, 0), (0, 3, -3)]),
    "halves": ([[(1, "A"), (7, "B")], [(8, "B")]], [(3.13, 3.13, 0), (3, 3.06, -0.13)]),
}


@pytest.fixture(scope="module")
def careers(spark):
    rows = [
        make_enrolment(
            10 * year + index,
            nrp=name,
            path=name,
            tahun=year,
            sks_mk=sks,
            huruf_nilai=grade,
        )
        for name, (terms, _) in GRADE_HISTORIES.items()
        for year, courses in enumerate(terms)
        for index, (sks, grade) in enumerate(courses)
    ]
    return sorted(
        collect_rows(
            snapshots(spark, rows),
            "nrp",
            "tahun",
            "ips",
            "ipk_saat_itu",
            "perubahan_ips",
        )
    )


@pytest.mark.parametrize("name", GRADE_HISTORIES)
def test_computes_term_gpa_cumulative_gpa_and_gpa_change(careers, name):
    assert [row[2:] for row in careers if row[0] == name] == GRADE_HISTORIES[name][1]


def round_half_up(value):
    return math.copysign(math.floor(abs(value) * 100 + Fraction(1, 2)), value) / 100


def weighted_gpa(rows):
    credits = sum(row["sks_mk"] for row in rows)
    points = sum(
        row["sks_mk"] * Fraction(GRADE_SCALE.get(row["huruf_nilai"], 0)) for row in rows
    )
    return points / credits if credits > 0 else 0


def test_snapshots_match_exact_reference_for_latest_document(spark):
    rng = random.Random(4)
    rows_by_document = defaultdict(list)
    for row_seq in range(4000):
        row = make_enrolment(
            row_seq,
            batch_id=rng.randrange(3),
            path=rng.choice(["a", "B", "é"]),
            nrp=str(rng.randrange(40)),
            tahun=rng.choice([1900, 2022, 2023]),
            semester=rng.choice(["Gasal", "Genap"]),
            sks_mk=rng.choice([0, 1, 2, 3, 4, 9, 40]),
            huruf_nilai=rng.choice([*GRADE_SCALE, "T", None]),
        )
        rows_by_document[row["batch_id"], row["path"], row["nrp"]].append(row)

    expected = {}
    for (_, _, nrp), rows in sorted(rows_by_document.items()):
        rows_with_term = [((row["tahun"], row["semester"]), row) for row in rows]
        for term, _ in rows_with_term:
            previous_term = max(
                (row_term for row_term, _ in rows_with_term if row_term < term),
                default=None,
            )
            term_rows = [row for row_term, row in rows_with_term if row_term == term]
            previous_gpa = weighted_gpa(
                [row for row_term, row in rows_with_term if row_term == previous_term]
            )
            expected[nrp, *term] = (
                round_half_up(weighted_gpa(term_rows)),
                sum(row["sks_mk"] for row in term_rows),
                sum(
                    row["sks_mk"] * (row["huruf_nilai"] not in ("D", "E"))
                    for row in term_rows
                ),
                len(term_rows),
                round_half_up(
                    weighted_gpa(
                        [row for row_term, row in rows_with_term if row_term <= term]
                    )
                ),
                (
                    round_half_up(weighted_gpa(term_rows) - previous_gpa)
                    if previous_gpa
                    else 0
                ),
            )

    input_rows = [row for rows in rows_by_document.values() for row in rows]
    input_rows += rng.choices(input_rows, k=1000)
    result = collect_rows(
        snapshots(spark, input_rows), "nrp", "tahun", "semester", *SNAPSHOT_MEASURES
    )

    assert {row[:3]: row[3:] for row in result} == expected
