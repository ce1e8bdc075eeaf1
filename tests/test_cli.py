"""End-to-end CLI tests covering argument parsing, output tables and exit codes."""

from __future__ import annotations

import os
import shlex
import subprocess
import sys
from datetime import date

import pytest

from starmart.cli import main
from starmart.model.star import DIMENSIONS, STAR_SCHEMA
from starmart.storage import catalog
from starmart.storage.store import TableStore
from tests.samples import SHOP_TABLES, make_order_change, override_order
from tests.support import rows


@pytest.fixture
def run(spark, shop_dir):
    """Provide a CLI runner that returns the exit code. ``source`` defaults to the sample shop."""

    def invoke(
        command: str, target: TableStore | None = None, source: str | None = shop_dir
    ) -> int:
        args = shlex.split(command)
        args += ["--source", source] if source else []
        args += ["--target", target.root.location] if target else []
        return main(args, spark)

    return invoke


def test_load_report_and_sql(spark, run, store, tmp_path, capsys):
    assert run("load --as-of 2017-04-10 --stock-date 2017-04-09 --strict", store) == 0
    assert set(STAR_SCHEMA) <= set(store.names())
    assert store.read("fact_store_stock").first().date_id == 20170409

    reports = TableStore(spark, str(tmp_path / "reports"))
    options = f"--warehouse {store.root.location} --manager Bo --quarter 2017Q1"
    assert run(f"report --name report_team_sales {options}", reports, source=None) == 0
    assert [name for name, _ in rows(reports.read("report_team_sales"))] == [
        "Bo Park",
        "Cy Diaz",
    ]
    assert reports.locations("report_team_sales")[0] in capsys.readouterr().out

    assert run(f"report --name report_order_counts {options}", reports) == 1
    assert (
        run(f"report --name report_order_counts {options} --since 2017-03-01", reports)
        == 0
    )
    assert rows(reports.read("report_order_counts")) == [(7, 4, 3)]

    statement = (
        "SELECT order_id FROM store_orders EXCEPT SELECT order_id FROM fact_order"
    )
    assert run(f"sql '{statement}' --warehouse {store.root.location}") == 0
    assert "|107 " in capsys.readouterr().out


def test_load_only_dimensions_with_custom_calendar(run, store):
    assert (
        run(
            "load --only dimensions --calendar-start 2030-01-01 --calendar-days 2",
            store,
        )
        == 0
    )
    assert store.names() == list(DIMENSIONS)
    assert rows(store.read("dim_date").select("date")) == [
        (date(2030, 1, 1),),
        (date(2030, 1, 2),),
    ]


def test_maintenance_commands(spark, run, shop_with, warehouse, capsys):
    updated_source_dir = shop_with(
        store_orders=override_order(103, shipped_date="2017-04-11")
    ).folder
    assert (
        run(f"drift --warehouse {warehouse.root.location}", source=updated_source_dir)
        == 0
    )
    assert "|103     |changed|shipped_date " in capsys.readouterr().out
    assert run("refresh --as-of 2017-04-11", warehouse, updated_source_dir) == 0
    assert "2 lines marked" in capsys.readouterr().out

    change_feed_dir = shop_with(
        order_changes=[make_order_change(1, 101, customer_id=77)]
    ).folder
    assert run("update --as-of 2017-04-13", warehouse, change_feed_dir) == 0
    assert run("backfill --first-day 2017-04-11 --last-day 2017-04-12", warehouse) == 0
    assert run("infer", warehouse, source=None) == 0

    namespace = catalog.generate_namespace_name("dwh")
    unchanged_partition, changed_partition = warehouse.locations("fact_order")[:2]
    assert run(f"compact --namespace {namespace}", warehouse, source=None) == 0
    unreferenced_paths = capsys.readouterr().out.splitlines()
    assert (
        changed_partition in unreferenced_paths
        and unchanged_partition not in unreferenced_paths
    )
    assert spark.table(f"{namespace}.fact_store_stock").count() == 4 * 3
    assert (
        spark.table(f"{namespace}.dim_customer").filter("customer_id = 77").count() == 1
    )


def test_audit_fails_on_constraint_violations(run, shop_with, capsys):
    assert run("audit") == 0
    assert run("audit", source=shop_with(brands=SHOP_TABLES["brands"][:1]).folder) == 1
    assert (
        "products.brand_id: 1 rows break the reference rule" in capsys.readouterr().out
    )


def test_command_output_can_be_used_as_source(spark, run, store, tmp_path):
    assert run("delete --where staffs 'staff_id = 3'", store) == 1
    assert (
        run("delete --where stores 'store_id = 2' --where stores 'false'", store) == 0
    )

    renumbered = TableStore(spark, str(tmp_path / "renumbered"))
    command = "renumber --where products 'model_year = 2016'"
    assert run(command, renumbered, store.root.location) == 0
    assert rows(renumbered.read("stocks")) == [(1, 10, 5), (1, 13, 0)]


def test_export_ingest_rebuild_and_stream(spark, run, store, awkward_dir):
    namespace = catalog.generate_namespace_name("source")
    commands = [
        "export --quarter 2017Q1",
        "ingest",
        "offboard",
        f"rebuild --namespace {namespace}",
    ]
    for command in [*commands, "stream order_activity", "stream lake_intake"]:
        assert run(command, store, awkward_dir) == 0
    assert {"sales_mart", "lake_quarantine", "order_activity"} <= set(store.names())
    assert len(catalog.list_table_names(spark, namespace)) == 9
    assert store.root.exists("lake_intake/lines/route=quarantine")


def test_query_command_writes_full_result(spark, run, tmp_path):
    assert (
        run(f"query report_orders_by_year --output {tmp_path}/out --output-format csv")
        == 0
    )
    assert rows(spark.read.csv(f"{tmp_path}/out", header=True)) == [
        ("2016", "1"),
        ("2017", "6"),
    ]


def test_process_cleans_up_only_its_own_scratch_files(shop_dir, tmp_path):
    other_job_file = tmp_path / "shared" / "starmart-of-another-job" / "step"
    other_job_file.parent.mkdir(parents=True)
    other_job_file.touch()
    result = subprocess.run(
        [sys.executable, "-m", "starmart", "query", "dim_store", "--source", shop_dir],
        env=os.environ
        | {
            "PYTHONPATH": os.pathsep.join(map(os.path.abspath, sys.path)),
            "PYSPARK_SUBMIT_ARGS": f"--conf spark.checkpoint.dir={tmp_path}/shared pyspark-shell",
        },
        cwd=tmp_path,
        capture_output=True,
        text=True,
        check=True,
        timeout=300,
    )
    assert "North" in result.stdout
    assert f"dim_store in file:{tmp_path}/shared/" in result.stderr
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == [other_job_file]


@pytest.mark.parametrize(
    "line", ["query nothing", "load --only facts --strict", "export --quarter 2017Q5"]
)
def test_invalid_arguments_fail_fast(run, store, line):
    with pytest.raises(SystemExit):
        run(line, store)
