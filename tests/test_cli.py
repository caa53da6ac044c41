"""End-to-end CLI tests, from landing files to scores and streaming tables."""

import uuid

import pytest

from cartflow.cli import main
from cartflow.sources import tables
from tests.support import make_event, write_landing_file, values


def test_lists_landing_files_and_backfills_one_month(warehouse, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    write_landing_file(
        landing_dir,
        "two-months.csv",
        [make_event("view"), make_event("cart", 40 * 86_400)],
    )
    main(["files", "--landing", str(landing_dir)])
    assert "two-months.csv" in capsys.readouterr().out

    main(
        [
            "backfill",
            "--landing",
            str(landing_dir),
            "--month",
            "2024-02",
            "--warehouse",
            warehouse.location,
        ]
    )
    assert values(warehouse.read(tables.MONTHLY_TREND)) == [("2024-02", 1, 0, 0, None)]


def test_query_command_prints_results(awkward_dir, capsys):
    main(["query", "quality_rule_counts", "--data", awkward_dir])
    assert "precio_valido" in capsys.readouterr().out


def test_show_command_rejects_unknown_table(tmp_path):
    with pytest.raises(SystemExit):
        main(["show", "nothing", "--warehouse", str(tmp_path)])
