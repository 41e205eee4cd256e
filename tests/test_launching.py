import json
import os
import shutil
import time

import pytest

from tallyhouse import Settings, Warehouse
from tallyhouse.cli import main
from tallyhouse.plans.catalog import JOBS, REPORTS, resolve_jobs
from tallyhouse.sinks import tables
from tallyhouse.streaming.launcher import catch_up, launch, stop
from tallyhouse.streaming.lease import EXPIRY_SECONDS
from tests.support.compare import assert_rows_equal


def test_resolve_jobs_includes_dependencies(spark, shop):
    jobs = resolve_jobs(
        shop.warehouse(spark), ["payment_user_window", "trade_order_detail"]
    )
    assert [job.name for job in jobs] == [
        "trade_order_detail",
        "trade_pay_detail",
        "payment_user_window",
    ]
    with pytest.raises(ValueError, match="no_such_job"):
        resolve_jobs(shop.warehouse(spark), ["no_such_job"])


def test_page_summaries_launched_together_share_upstream_job_across_restarts(
    spark, shop
):
    def resolve_job_names(*names: str) -> list[str]:
        return [job.name for job in resolve_jobs(shop.warehouse(spark), names)]

    summary_names = ["user_login_window", "home_detail_uv_window"]
    assert resolve_job_names("user_login_window") == ["user_login_window"]
    assert resolve_job_names(*summary_names) == ["page_view_facts", *summary_names]
    catch_up(resolve_jobs(shop.warehouse(spark), summary_names))
    assert resolve_job_names("user_login_window") == [
        "page_view_facts",
        "user_login_window",
    ]


def test_launch_skips_running_jobs_and_resumes_stopped_jobs(spark, shop):
    cart_job, _ = jobs = resolve_jobs(
        shop.warehouse(spark, live=True, trigger_seconds=0),
        ["trade_cart_add", "order_lifecycle"],
    )
    shop.change(0, "cart_info", id=1)
    shop.deliver()
    queries = launch(jobs)
    try:
        assert len(queries) == 2 and launch(jobs) == {}
        queries[cart_job.name].processAllAvailable()
        queries[cart_job.name].stop()

        shop.change(1, "cart_info", id=2)
        shop.deliver()
        restarted_queries = launch(jobs)
        queries |= restarted_queries
        assert list(restarted_queries) == [cart_job.name]
        restarted_queries[cart_job.name].processAllAvailable()
    finally:
        stop(queries.values())
    assert sorted(fact.id for fact in cart_job.result().collect()) == ["1", "2"]


def test_job_in_another_application_counts_as_running_until_lease_expires(spark, shop):
    (job,) = resolve_jobs(shop.warehouse(spark), ["trade_cart_add"])
    lease_path = shop.root / job.name / "leases" / "another-application"
    lease_path.mkdir(parents=True)
    assert launch([job]) == {}
    os.utime(lease_path, (0, time.time() - EXPIRY_SECONDS - 1))
    assert not job.is_running()


@pytest.mark.parametrize(
    "settings", [{"window_seconds": 7}, {"window_seconds": 0}, {"disorder_seconds": -1}]
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        Settings(**settings)


def test_job_rejects_state_built_with_different_settings(spark, shop):
    shop.run(spark, JOBS["user_register_window"])
    with pytest.raises(ValueError, match="first started with"):
        shop.run(spark, JOBS["user_register_window"], window_seconds=60)


def test_job_rejects_existing_tables_without_checkpoint(spark, shop, tmp_path):
    job = shop.run(spark, JOBS["trade_cart_add"])
    shutil.copytree(
        shop.root, tmp_path / "restored", ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(ValueError, match="lost its checkpoint"):
        JOBS[job.name](Warehouse(job.inputs, str(tmp_path / "restored"))).start()


def test_missing_input_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="ods_db"):
        JOBS["trade_cart_add"].run_once(spark, str(tmp_path / "typo"))


def test_cli_lists_all_jobs_and_reports(capsys):
    main(["list"])
    listed_names = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert listed_names >= JOBS.keys() | REPORTS.keys()


def test_cli_runs_job_and_queries_its_output(spark, shop, capsys):
    shop.search(0, "ACME手机壳")
    shop.deliver()
    main(
        [
            "run",
            "keyword_window",
            "--inputs",
            shop.folder,
            "--root",
            str(shop.root),
            "--to-console",
        ],
        spark,
    )
    stdout = capsys.readouterr().out
    assert "手机壳" in stdout and json.loads(stdout.splitlines()[-1])["row_count"] == 2

    main(
        ["dashboard", "keyword_cloud", "--root", str(shop.root), "--day", "20240301"],
        spark,
    )
    assert {
        json.loads(line)["keyword"] for line in capsys.readouterr().out.splitlines()
    } == {"acme", "手机壳"}


def test_cli_passes_parameters_to_job(spark, shop, capsys):
    shop.change(0, "ware_stock", sku_id=1)
    shop.deliver()
    parameters = [
        "--set",
        "cdc_table_mirror.source_table=ware_stock",
        "--set",
        "cdc_table_mirror.key=sku_id",
    ]
    main(
        [
            "run",
            "cdc_table_mirror",
            "--inputs",
            shop.folder,
            "--root",
            str(shop.root),
            *parameters,
        ],
        spark,
    )
    write_summary = json.loads(capsys.readouterr().out)
    assert (write_summary["sink_table"], write_summary["row_count"]) == (
        "ods_db_mirror",
        1,
    )


def test_cli_shows_status_and_exports_current_rows(spark, shop, tmp_path, capsys):
    shop.rule("r", "spu_info", "ALL", "dim_spu_info", "dim", "id,spu_name")
    shop.change(0, "spu_info", "update", id=2, spu_name="phones")
    shop.send("ods_db", None)
    shop.run(spark, JOBS["dim_sync"])

    main(["status", "--root", str(shop.root)], spark)
    status = json.loads(capsys.readouterr().out)
    assert status.pop("completed")
    assert status == {
        "job": "dim_sync",
        "running": False,
        "last_batch": 0,
        "rejected_messages": 1,
    }

    main(
        [
            "export",
            "dim_sync",
            "--root",
            str(shop.root),
            "--output",
            str(tmp_path / "export"),
        ],
        spark,
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "export" / "dim_spu_info")),
        [("1", "kitchen"), ("2", "phones")],
    )


def test_cli_lists_directories_superseded_by_compaction(
    spark, shop, monkeypatch, capsys
):
    monkeypatch.setattr(tables, "COMPACTION_FAN_IN", 2)
    for _ in range(3):
        shop.change(0, "cart_info", id=1)
        job = shop.run(spark, JOBS["trade_cart_add"])
    main(["superseded", "--root", str(shop.root)], spark)
    assert [path.rpartition("/")[2] for path in capsys.readouterr().out.split()] == [
        "part=batch_0",
        "part=batch_1",
    ]
    assert job.result().count() == 3


def test_cli_writes_report(spark, shop, tmp_path):
    shop.view(0)
    shop.deliver()
    main(
        [
            "report",
            "visit_sessions",
            "--inputs",
            shop.folder,
            "--output",
            str(tmp_path / "report"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "report")).first().entry_page == "home"
