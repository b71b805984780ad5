"""Tests for user-supplied SQL, using synthetic scripts."""

import json
from pathlib import Path

import duckdb
import pytest

from exprlake.operators.user_sql import NotAQuery, warehouse_sql
from exprlake.plans.gate import run_sql_checks
from exprlake.queries import warehouse
from tests.builders import rows_by_key, sorted_rows, run_rows, make_star_schema, table
from tests.comparison import connect

ERROR = (None, None, "ERROR")

SCRIPTS = {
    "comments": (
        "/* a; */ SELECT 'PASS' AS status, '; drop {x}' AS note; -- end",
        (1, 0, "PASS"),
    ),
    "no rows": ("SELECT 'FAIL' AS status FROM dim_run WHERE false", (0, 0, "PASS")),
    "spellings": (
        "SELECT explode(array('PASS', 'pass', 'PASS ', NULL)) AS status",
        (4, 3, "FAIL"),
    ),
    "number": ("SELECT 1 AS status", (1, 1, "FAIL")),
    "same names": (
        "SELECT g.run_id, r.run_id, NULL AS `a.b`, 'PASS' AS status "
        "FROM dim_gene g JOIN dim_run r ON g.run_id = r.run_id",
        (2, 0, "PASS"),
    ),
    "no status": ("SELECT run_id FROM dim_run", ERROR),
    "unknown column": ("SELECT tissue AS status FROM dim_sample", ERROR),
    "fails late": ("SELECT 'PASS' AS status, raise_error(run_id) FROM dim_run", ERROR),
    "two queries": ("SELECT 'PASS' AS status; SELECT 'PASS' AS status", ERROR),
    "empty": ("-- nothing", ERROR),
    "drop": ("DROP VIEW dim_gene", ERROR),
    "setting": ("SET spark.sql.shuffle.partitions = 1", ERROR),
    "hidden write": (
        "WITH x AS (FROM dim_run) INSERT INTO dim_run SELECT * FROM x",
        ERROR,
    ),
}


def test_sql_checks_return_status_per_script_and_save_result_rows(spark, out):
    scripts_df = table(
        spark, "check_scripts", [(name, case[0]) for name, case in SCRIPTS.items()]
    )
    results = rows_by_key(
        run_sql_checks(make_star_schema(spark, run_rows("r")), scripts_df, out),
        "script_name",
    )
    assert {name: row[1:4] for name, row in results.items()} == {
        name: case[1] for name, case in SCRIPTS.items()
    }
    assert "tissue" in results["unknown column"].error
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"

    file_contents = (path.read_text() for path in Path(out, "checks").rglob("*.json"))
    saved_rows = [
        json.loads(line) for content in file_contents for line in content.splitlines()
    ]
    expected_row = {"a.b": None, "run_id": "r", "run_id_2": "r", "status": "PASS"}
    assert saved_rows.count({"script_name": "same names", "result": expected_row}) == 2


def test_write_statements_are_rejected_before_execution(spark, tmp_path):
    query = f"INSERT OVERWRITE DIRECTORY '{tmp_path}/copy' USING parquet SELECT * FROM dim_run"
    with pytest.raises(NotAQuery):
        warehouse_sql(make_star_schema(spark, run_rows("r")), query)
    assert not list(tmp_path.iterdir())


def test_binds_parameters_and_preserves_existing_temp_views(spark):
    spark.range(3).createTempView("dim_gene")
    query = "SELECT gene_id FROM dim_gene WHERE gene_length > :least AND run_id = :run"
    result_df = warehouse_sql(
        make_star_schema(spark, run_rows("o'r")), query, {"least": 1000, "run": "o'r"}
    )
    assert sorted_rows(result_df) == [(12,)]
    assert spark.table("dim_gene").count() == 3
    assert spark.catalog.dropTempView("dim_gene") and not spark.catalog.dropTempView(
        "dim_run"
    )


def test_check_script_results_match_duckdb(spark, tables):
    def run_duckdb_check(query: str) -> tuple:
        with connect(tables) as conn:
            try:
                result = conn.sql(query)
                statuses = result.to_arrow_table()["status"].to_pylist()
            except (duckdb.Error, AttributeError, KeyError):
                return ERROR
        failed_count = sum(status != "PASS" for status in statuses)
        return len(statuses), failed_count, "FAIL" if failed_count else "PASS"

    with connect(tables) as conn:
        scripts = conn.sql("FROM check_scripts").fetchall()
    expected = sorted(
        ((name, *run_duckdb_check(query)) for name, query in scripts), key=repr
    )
    assert sorted_rows(warehouse.run_sql_checks(spark, tables)) == expected
