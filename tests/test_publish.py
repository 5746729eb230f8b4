"""Tests for publishing over JDBC to an embedded in-memory database."""

from dataclasses import replace

import pytest
from gradehouse.schema import (
    BASE_TABLES,
    COURSES,
    FACTS,
    PASS_COUNTS,
    STUDENTS,
    TERMS,
)
from gradehouse.sources.jdbc import Database
from tests.support.builders import make_star


@pytest.fixture
def star(spark):
    # Synthetic students with edge-case values that a lossy conversion would corrupt.
    students = [
        (2**62, "007", "Ñandú \U0001f393", "", 3.05),
        (-(2**62), "07", " ", None, None),
    ]
    return make_star(
        spark,
        {
            STUDENTS: students,
            COURSES: [(1, "XY100001", "Logika", 3, "Persiapan")],
            TERMS: [(1, 2023, "Gasal")],
            FACTS: [(1, 2**62, 1, 1, 2, 10.5), (2, -(2**62), 1, 1, 7, 0)],
        },
    )


@pytest.fixture
def database(spark):
    return Database(Database.embedded(spark).url, connections=2)


def test_reads_jdbc_config_from_session_and_hides_password_in_repr(spark, settings):
    assert Database.from_session(spark) is None
    # The URL and password are dummy values.
    jdbc_conf = {
        "url": "jdbc:example://db",
        "password": "not-a-secret",
        "connections": "3",
    }
    settings(
        {f"spark.gradehouse.jdbc.{name}": value for name, value in jdbc_conf.items()}
    )

    database = Database.from_session(spark)

    assert database == Database("jdbc:example://db", {"password": "not-a-secret"}, 3)
    assert "not-a-secret" not in repr(database)
