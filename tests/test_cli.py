from fractions import Fraction

import pandas as pd
import pytest

from cohortkit.cli import build_parser, find_jobs, run
from cohortkit.functions.dates import Period
from cohortkit.plans.membership import active_members


def parse(*argv):
    return build_parser().parse_args(argv)


def test_every_job_has_help(capsys):
    parser = build_parser()
    for name, job in find_jobs().items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out


def test_options_are_parsed_by_parameter_type():
    assert parse(
        "population_scoring", "in", "--month", "2020-08"
    ).month == Period.month(2020, 8)
    assert parse(
        "measure_scorecard", "in", "--load-months", "201908", "201909"
    ).load_months == [201908, 201909]
    assert parse(
        "segment_stability", "in", "--validation-share", "1/3"
    ).validation_share == Fraction(1, 3)
    args = parse(
        "composite_target", "in", "--weights", '{"outcome_2": 3}', "--complete-only"
    )
    assert (args.weights, args.complete_only, args.upper) == (
        {"outcome_2": 3},
        True,
        0.5,
    )


def test_run_applies_options_and_writes_result(spark, data_dir, tmp_path):
    run(
        spark,
        parse(
            "active_members",
            data_dir,
            "--month",
            "2019-03",
            "--result",
            str(tmp_path / "members"),
        ),
    )
    expected = active_members(spark, data_dir, month=Period.month(2019, 3))
    assert sorted(pd.read_parquet(tmp_path / "members").span_id) == sorted(
        row.span_id for row in expected.collect()
    )


def test_run_prints_rows_when_result_path_is_omitted(spark, data_dir, capsys):
    run(spark, parse("gains_table", data_dir))
    assert "captured" in capsys.readouterr().out
