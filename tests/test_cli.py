"""End-to-end CLI tests, from synthetic input files to query results."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.made_up import trip_times_in_month, make_trip, write_monthly_file, write_text
from tripmill import cli
from tripmill.model.dictionaries import DICTIONARIES
from tripmill.plans.ingest import ZONE_FILE


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    write_monthly_file(
        landing_dir, "2025-01", [make_trip(), make_trip(), make_trip(fare_amount=-1.0)]
    )
    write_monthly_file(
        landing_dir,
        "2025-02",
        [make_trip(**trip_times_in_month("2025-02"), DOLocationID=5)],
    )
    write_text(
        landing_dir / ZONE_FILE,
        "id,borough,zone,service",
        "132,East,Field,Air",
        "236,West,Park,Core",
    )
    for lookup in DICTIONARIES:
        csv_rows = (
            ",".join([str(code), *["label"] * len(lookup.labels)]) for code in (1, 2)
        )
        write_text(
            landing_dir / f"{lookup.name}.csv",
            ",".join([lookup.key, *lookup.labels]),
            *csv_rows,
        )
    return landing_dir


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        exit_code = cli.main([str(arg) for arg in args], spark)
        return exit_code, "".join(capsys.readouterr())

    return run_cli


def test_two_deliveries_end_to_end(run, lake, landing, tmp_path):
    first_result = run(
        "run", lake.root, landing, "--end", "2025-01", "--dictionaries", landing
    )
    assert first_result == (0, "57 of 57 checks passed\n")

    assert run("ingest", lake.root, landing, "--end", "2025-02-14") == (
        0,
        "added 1 of 4 rows\n",
    )
    for command in ("build", "check"):
        assert run(command, lake.root) == (
            cli.EXIT_CHECKS_FAILED,
            "56 of 57 checks passed\n",
        )

    _, output = run(
        "sql",
        lake.root,
        "SELECT sum(total_amount) FROM fact_trips JOIN stage_trips USING (total_amount)",
    )
    assert "208.80" in output

    assert (
        run(
            "query", lake.root, "check_relationships", "--output", tmp_path / "orphans"
        )[0]
        == 0
    )
    assert pq.read_table(tmp_path / "orphans")["missing_key"].to_pylist() == [5]

    stale_write_dir = Path(lake.root, "gold/dim_zone/write=earlier")
    stale_write_dir.mkdir()
    assert run("compact", lake.root, "dim_zone") == (0, f"{stale_write_dir}\n")
    assert lake.table("dim_zone").read_storage().count() == 2


def test_partial_ingest_can_be_built_and_restated_after_missing_month(
    run, lake, landing
):
    assert (
        run("ingest", lake.root, landing, "--start", "2024-12", "--end", "2025-01")[0]
        == cli.EXIT_REFUSED
    )
    assert run("build", lake.root, "--dictionaries", landing) == (
        0,
        "57 of 57 checks passed\n",
    )
    write_monthly_file(landing, "2025-01", [make_trip(total_amount=5.0)])
    assert run("restate", lake.root, landing) == (
        0,
        "restated 2025-01\n57 of 57 checks passed\n",
    )
    assert [row.total_amount for row in lake["fact_trips"].collect()] == [5]


@pytest.mark.parametrize(
    ("months", "message", "stored"),
    [
        (["--start", "2025-02", "--end", "2025-01"], "before it starts", []),
        (["--start", "2026-07"], "no file was delivered", ["zone_lookup"]),
    ],
)
def test_ingest_rejects_invalid_month_ranges(
    run, lake, landing, months, message, stored
):
    exit_code, output = run("ingest", lake.root, landing, *months)
    assert exit_code == cli.EXIT_REFUSED
    assert message in output
    assert list(lake) == stored


def test_invalid_sql_reports_single_line_error(run, empty_lake):
    exit_code, output = run("sql", empty_lake.root, "SELECT nope FROM fact_trips")
    assert exit_code == cli.EXIT_REFUSED
    assert output.splitlines()[-1].startswith("tripmill: [UNRESOLVED_COLUMN")
