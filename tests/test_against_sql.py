"""Check that every query with a plain SQL definition returns exactly the same result as that SQL."""

import pytest

from tests.comparing import SqlOracle, assert_tables_equal, collect_dicts
from tripmill import plain_sql
from tripmill.cli import QUERIES
from tripmill.plans import queries as trials
from tripmill.plans.figures import BUILT_TABLES

QUERIES_WITH_SQL = sorted(QUERIES.keys() & plain_sql.read_definitions().keys())
# Dry runs and audits of data that has not been loaded yet require an export rather than a lake.
EXPORT_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if hasattr(trials, name) or name == "zone_list_changes"
]
LAKE_QUERIES = [name for name in QUERIES_WITH_SQL if name not in EXPORT_QUERIES]


@pytest.mark.parametrize("name", LAKE_QUERIES)
def test_query_matches_sql_on_built_lake(spark, awkward_lake, answers, name):
    assert_tables_equal(QUERIES[name](spark, awkward_lake.root), answers[name])


@pytest.mark.parametrize("name", LAKE_QUERIES)
def test_query_matches_sql_on_empty_lake(spark, empty_lake, empty_answers, name):
    assert_tables_equal(QUERIES[name](spark, empty_lake.root), empty_answers[name])


@pytest.mark.parametrize(
    "name", [*EXPORT_QUERIES, "star_join", "layer_reconciliation", "quarantine_sample"]
)
def test_query_matches_sql_on_export(spark, awkward_export, answers, name):
    assert_tables_equal(QUERIES[name](spark, awkward_export), answers[name])


@pytest.mark.parametrize(
    "name", sorted(set(BUILT_TABLES) & plain_sql.read_definitions().keys())
)
def test_stored_table_matches_sql(awkward_lake, answers, name):
    assert_tables_equal(awkward_lake[name], answers[name])


def test_load_audit_is_sorted_by_month(spark, awkward_export):
    months = [
        row["source_month"]
        for row in collect_dicts(QUERIES["load_audit"](spark, awkward_export))
    ]
    assert months == sorted(months)


@pytest.fixture(scope="module")
def empty_answers(empty_export):
    return SqlOracle(empty_export)
