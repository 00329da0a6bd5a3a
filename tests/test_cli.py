"""Tests for the CLI, run in-process with the test Spark session."""

import hashlib

import pytest

from tallyhouse.cli import SECRET_ENV_VAR, get_commands, main
from tests.support import assert_matches_definition


@pytest.fixture
def in_warehouse(warehouse):
    return ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(get_commands()) <= set(capsys.readouterr().out.split())


def test_exit_code_reflects_check_results(spark, dirty_dir, empty_dir, in_warehouse):
    assert main(["refresh_warehouse", "--data-dir", empty_dir, *in_warehouse]) == 0
    assert (
        main(
            ["check_warehouse", "--data-dir", empty_dir, *in_warehouse, "--env", "dev"]
        )
        == 0
    )
    assert main(["check_warehouse", "--data-dir", dirty_dir, *in_warehouse]) == 1


def test_marts_are_views_in_dev_and_tables_in_prod(
    spark, dirty_dir, warehouse, in_warehouse
):
    for env, schema, table_type in [
        ("dev", "staging", "VIEW"),
        ("prod", "finance", "EXTERNAL"),
    ] * 2:
        main(
            [
                "publish_environment",
                "--data-dir",
                dirty_dir,
                *in_warehouse,
                "--env",
                env,
            ]
        )
        table_name = f"{warehouse.prefix}{env}_{schema}.top_subscription_plan"
        assert spark.catalog.getTable(table_name).tableType == table_type
        assert_matches_definition(
            spark.table(table_name), dirty_dir, "top_subscription_plan"
        )


def test_reads_secret_from_environment(warehouse, dirty_dir, in_warehouse, monkeypatch):
    args = ["publish_masked_users", "--data-dir", dirty_dir, *in_warehouse]
    monkeypatch.delenv(SECRET_ENV_VAR, raising=False)
    with pytest.raises(SystemExit):
        main(args)
    # Dummy secret for testing only.
    monkeypatch.setenv(SECRET_ENV_VAR, "pepper")
    main(args)
    keys = {
        row.user_key for row in warehouse.table("masked_user", "analysts").collect()
    }
    assert hashlib.sha256(b"pepper:u0").hexdigest() in keys
