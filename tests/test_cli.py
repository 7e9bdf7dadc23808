"""End-to-end CLI tests, from loading a mart to querying the warehouse."""

import pytest

from tests.support.compare import assert_same_table, rows_on_disk
from tillhouse import TableArea
from tillhouse.cli import KEY_ENV_VAR, main
from tillhouse.jobs import JOBS
from tillhouse.settings import SAMPLE_KEY
from tillhouse.statements import load_statement


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command with the sample's dummy encryption key and returns its stdout."""
    monkeypatch.setenv(KEY_ENV_VAR, SAMPLE_KEY)

    def run_command(command: str, *extra_args: str) -> str:
        main([*command.split(), *extra_args])
        return capsys.readouterr().out

    return run_command


def test_list_shows_every_job(run):
    assert [line.split()[0] for line in run("list").splitlines()] == list(JOBS)


def test_stock_is_loaded_published_purged_and_queried(
    spark, run, sample, mart_dir, tmp_path
):
    warehouse = tmp_path / "warehouse"
    load_jobs = "stock_counts_load stock_movements_load"
    run(
        f"run {load_jobs} --raw {sample.folder} --mart {mart_dir} --source EC --today 2023-04-30 --days 60"
    )
    assert "FULL" in run(
        f"publish stock --mart {mart_dir} --warehouse {warehouse} --initial"
    )
    run(
        f"purge --warehouse {warehouse} --table stock_counts=stock_date --start 2023-04-01 --end 2023-04-30"
    )
    run(f"recluster {warehouse} stock_counts matnr")
    run(
        f"sql --output {tmp_path} {warehouse}",
        "SELECT * EXCEPT (source_system, run_ts) FROM stock_counts",
    )

    march_filter = "src = 'EC' AND stock_date BETWEEN '2023-03-01' AND '2023-03-31'"
    expected = sample.query(
        f"FROM ({load_statement('stock_counts_load')}) WHERE {march_filter}"
    )
    assert expected.num_rows > 0
    assert_same_table(spark.read.parquet(f"{tmp_path}/result"), expected)
    assert run(f"superseded {warehouse}") == ""
    assert rows_on_disk(f"{warehouse}/stock_counts") == expected.num_rows

    run(
        f"publish-table stock_counts --target all_counts --mart {mart_dir} --warehouse {warehouse}"
    )
    assert (
        TableArea(spark, str(warehouse)).read("all_counts").count() > expected.num_rows
    )


def test_set_option_overrides_job_parameter(spark, run, tiny, tmp_path):
    run(
        f"run top_products_per_store --raw {tiny.folder} --set count=2 --output {tmp_path}"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/top_products_per_store")
        .agg({"place": "max"})
        .first()[0]
        == 2
    )


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("run product_abc --raw . --source EC", "doesn't take --source"),
        ("run product_abc --raw . --set colour=red", "doesn't take colour"),
        ("purge --warehouse . --start 2021-01-01 --end 2021-01-02", "name the tables"),
    ],
)
def test_rejects_options_that_would_be_ignored(run, command, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run(command)


def test_rejects_incomplete_date_range(run, capsys):
    with pytest.raises(SystemExit):
        run("purge --warehouse . --start 2021-01-01")
    assert "both --start and --end" in capsys.readouterr().err


def test_cipher_key_is_required_except_for_trial_runs(run, monkeypatch, tiny, mart_dir):
    monkeypatch.delenv(KEY_ENV_VAR)
    assert "card_mask" in run(f"run payment_media --raw {tiny.folder}")
    with pytest.raises(SystemExit, match=KEY_ENV_VAR):
        run(f"run payment_collections_load --raw {tiny.folder} --mart {mart_dir}")
