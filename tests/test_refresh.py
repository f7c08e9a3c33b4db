"""Test the full refresh: what it writes, and what readers see after a rerun, rejection or interruption."""

import json
from pathlib import Path

import pytest

from starmart.cli import main
from starmart.model.star import FeedStar
from starmart.model.tables import FACT
from starmart.plans.extract import EXTRACT, export_transactions
from tests.samples import ACCOUNTS, EDGE_FEED
from tests.support import correction


@pytest.fixture(scope="module")
def clean_inputs(make_inputs):
    return make_inputs(txn_feed=EDGE_FEED[:6])


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out)

    return run_cli


def test_export_partitions_by_month_and_overwrites_previous_export(
    edge_inputs, clean_inputs, warehouse
):
    export_transactions(warehouse, FeedStar(edge_inputs))
    root = Path(export_transactions(warehouse, FeedStar(clean_inputs)))
    months = [(2023, 1), (2023, 2), (2023, 12), (2024, 1), (2024, 2)]
    assert set(root.glob("*/*")) == {
        root / f"year={year}" / f"month={month}" for year, month in months
    }
    assert warehouse.read(EXTRACT).count() == 6


def test_update_command_publishes_to_catalog_only_when_quality_gate_passes(
    spark, command, make_inputs, tmp_path
):
    options = ("--warehouse", tmp_path, "--max-rate", 0.2, "--catalog", "maintained")
    assert command(
        "refresh", "--inputs", make_inputs(txn_feed=EDGE_FEED[:3]).folder, *options
    )["published"]
    updated_inputs = make_inputs(
        txn_feed=EDGE_FEED[:9],
        txn_corrections=[correction(n, f"T0{n}", void=True) for n in (7, 8)],
    )
    assert not command("update", "--inputs", updated_inputs.folder, *options)[
        "published"
    ]
    assert spark.table(f"maintained.{FACT}").count() == 3
    assert command(
        "update",
        "--inputs",
        updated_inputs.folder,
        *options,
        "--corrections",
        "--accounts",
    )["published"]
    assert spark.table(f"maintained.{FACT}").count() == 7
