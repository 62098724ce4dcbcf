"""End-to-end CLI tests on the filesystem, from ingested pages to reports."""

from datetime import date

import pytest

from forecourt.cli.commands import COMMANDS
from forecourt.cli.main import main
from tests import by_hand
from tests.support import get_sample_dataset_path, values


@pytest.fixture
def run(spark, lake, warehouse, tmp_path, capsys):
    """Provide a CLI runner that expands the DATA, LAKE, WAREHOUSE and OUT path placeholders and returns stdout."""
    placeholder_args = {
        "DATA": ["--data", get_sample_dataset_path("sf0.001")],
        "LAKE": ["--lake", lake.root.path],
        "WAREHOUSE": ["--warehouse", warehouse.folder.path],
        "OUT": [str(tmp_path / "out")],
    }

    def run_command(command: str) -> str:
        main(
            [
                argument
                for token in command.split()
                for argument in placeholder_args.get(token, [token])
            ]
        )
        return capsys.readouterr().out

    return run_command


def get_first_crawl_date() -> date:
    return min(
        card.page["fetched_at"]
        for card in by_hand.cards(get_sample_dataset_path("sf0.001"))
        if card.is_kept
    ).date()


def test_sql_feed_and_list_expired_commands(run, warehouse, tmp_path, capsys):
    run("import-tables DATA WAREHOUSE prod_listings")
    listing_count = (
        warehouse.prod.read().select("listing_id").dropna().distinct().count()
    )
    main(
        [
            "sql",
            "--warehouse",
            warehouse.folder.path,
            "SELECT count(DISTINCT listing_id) FROM prod_listings",
        ]
    )
    assert f" {listing_count}|" in capsys.readouterr().out
    assert "dim_processing_date" in run("list-unloaded WAREHOUSE")
    assert [run("feed WAREHOUSE --target OUT") for _ in range(2)] == [
        f"feed: {listing_count} documents\n"
    ] * 2
    assert run(f"list-expired --folder {tmp_path} --keep 0").startswith(
        f"{tmp_path}/_replaced/out."
    )


def test_catalog_command_populates_and_drops_tables(run):
    assert "batch_log" in run(
        f"catalog --schema lot --folder OUT --fill-from {get_sample_dataset_path('sf0.001')}"
    )
    assert "batch_log" not in run("catalog --schema lot --folder OUT --drop batch_log")


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert COMMANDS[name].run.__doc__.split()[0] in capsys.readouterr().out
