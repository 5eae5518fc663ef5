import json

import pytest

from tillmark import cli
from tillmark.sources.store import TableStore


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_job_output_can_be_read_by_downstream_job(spark, run, tmp_path, capsys):
    raw_dir = tmp_path / "sheets"
    tables_dir = tmp_path / "tables"
    run(
        "generate-samples",
        "--destination",
        raw_dir,
        "--shoppers",
        40,
        "--purchases",
        300,
    )
    run("marketplace-load", "--source", raw_dir, "--destination", tables_dir)
    assert "rows_after" in capsys.readouterr().out
    assert TableStore(spark, tables_dir).snapshot()["purchases"].count() == 300

    run(
        "top-buyers",
        "--source",
        tables_dir,
        "--k",
        5,
        "--output",
        tmp_path / "top",
        "--output-format",
        "csv",
    )
    assert spark.read.csv(str(tmp_path / "top"), header=True).count() == 5


def test_option_types_match_job_parameter_types(tmp_path):
    parse_args = cli.build_parser().parse_args
    options = parse_args(
        "marketplace-dashboard --source s --destination d --min-age 30 --professions A B".split()
    )
    assert (options.min_age, options.max_age, options.professions) == (
        30.0,
        None,
        ["A", "B"],
    )
    options = parse_args("buyer-abc --source s --abc-limits 0.5 0.75".split())
    assert options.abc_limits == [0.5, 0.75]

    (tmp_path / "typos.json").write_text(json.dumps({"DOCTOR": ["DOCTER"]}))
    options = parse_args(
        ["fix-typos", "--source", "s", "--corrections", str(tmp_path / "typos.json")]
    )
    assert options.corrections == {"DOCTOR": ["DOCTER"]}


def test_job_requires_path_and_date_arguments(run, capsys):
    with pytest.raises(SystemExit):
        run("attempts-etl")
    assert (
        "required: --source, --destination, --start, --end" in capsys.readouterr().err
    )
