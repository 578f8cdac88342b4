"""The named-job registry and the command line."""

from taxilens.jobs import run_report
from taxilens.__main__ import main
from taxilens.jobs import all_jobs
from tests.catalog import SQL_CHECKED


def test_every_checked_report_is_a_named_job():
    jobs = all_jobs()
    assert {name for name, *_ in SQL_CHECKED} <= set(jobs)
    assert {"zone_flow_stationary_share", "fit_tank_dynamics", "approx_distinct_routes_by_month"} <= set(jobs)


def test_cli_lists_and_runs(spark, sf_small, scratch, capsys):
    assert main(["--list"]) == 0
    assert "monthly_max_toll_trips" in capsys.readouterr().out.split()
    assert main(["peak_hours_overall", sf_small, "--output", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0


def test_sizing_scales_with_input():
    from taxilens.session import sizing

    small = sizing(10 * 1024**2, 8)
    big = sizing(100 * 1024**4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (128 * 1024**2)


def test_all_reports_from_trip_files_and_a_zone_csv(spark, scratch, sf_small):
    zones = spark.read.parquet(f"{sf_small}/taxi_zones.parquet")
    zones.coalesce(1).write.option("header", "true").option("quoteAll", "true").csv(f"{scratch}/zones.csv")
    settings = {"target": f"{scratch}/out", "month": "5", "year": "2023"}
    found = run_report(spark, "publish_trip_reports", f"{sf_small}/taxi_trips.parquet", f"{scratch}/zones.csv", settings)
    assert found.count() == 6 and found.where("rows > 0").count() >= 5
    loaded = run_report(
        spark, "load_delivery", f"{sf_small}/taxi_trips.parquet", f"{scratch}/zones.csv", {"path": f"{scratch}/trips", "delivery": "3"}
    )
    assert loaded.where("delivery = 3").count() == loaded.count() > 20
