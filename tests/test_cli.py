"""Tests for the CLI and the example files."""

from pathlib import Path

import pytest

from pulcro.cli import main
from pulcro.plans.spec import parse_spec
from pulcro.plans.tickets import STANDARD_RULES

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"


@pytest.fixture(autouse=True)
def keep_the_session_zone(configure):
    configure("spark.sql.session.timeZone", "UTC")


def test_example_spec_matches_standard_rules():
    rules = parse_spec((EXAMPLES_DIR / "tickets.yaml").read_text()).rules
    assert (rules.fields, rules.duplicates) == (
        STANDARD_RULES.fields,
        STANDARD_RULES.duplicates,
    )
    assert rules.allowed_values == STANDARD_RULES.allowed_values


def test_spec_without_inputs_exits_with_usage_error(tmp_path, capsys):
    (tmp_path / "spec.yaml").write_text("{output: {}, mappings: {a: {source: A}}}")
    with pytest.raises(SystemExit):
        main(["clean", str(tmp_path / "spec.yaml")])
    assert "no input_files" in capsys.readouterr().err
