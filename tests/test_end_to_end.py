"""End-to-end tests for config-driven runs through the CLI."""

import json
from pathlib import Path

import pytest

from ebbwatch.__main__ import main


@pytest.fixture
def settings(bank, tmp_path):
    return {
        "data_dir": bank.path,
        "output_dir": str(tmp_path / "out"),
        "features": {"history_columns": ["ctrx_quarter"], "deltas": [1]},
        "experiment": {"seeds": 1, "trees": {"rounds": 3}},
        "tuning_trials": 1,
    }


def test_run_in_test_mode_writes_to_separate_tables(spark, settings, tmp_path):
    config_path = tmp_path / "config.json"
    config_path.write_text(
        json.dumps(settings | {"process": "labels", "test_run": True})
    )
    main(["run", str(config_path)])
    assert {entry.name for entry in (tmp_path / "out").iterdir()} == {
        "registry",
        "test_tables",
    }
