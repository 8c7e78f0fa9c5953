import pytest

from flowgauge import cli
from flowgauge.sources.workspace import Table, Workspace


def test_every_job_has_a_subcommand():
    parser = cli.build_parser()
    assert all(
        parser.parse_args([job.__name__, "tables"]).job is job for job in cli.JOBS
    )
    assert set(cli.FAILURE_CONDITIONS) <= set(cli.JOBS)


@pytest.mark.parametrize(
    ("options", "exit_code"),
    [
        (["--limit-ms", "1"], 0),
        (["--limit-ms", "1", "--fail"], 1),
        (["--limit-ms", "1e9", "--fail"], 0),
    ],
)
def test_fail_flag_exits_nonzero_on_failed_check_after_writing_report(
    spark, data_dir, tmp_path, options, exit_code
):
    assert (
        cli.main(["latency_sla_report", data_dir, "--out-dir", str(tmp_path), *options])
        == exit_code
    )
    assert Workspace(spark, tmp_path).report("api_sla_report.json").newest()


def test_result_is_printed_and_saved(spark, data_dir, tmp_path, capsys):
    assert (
        cli.main(
            [
                "raw_data_checks",
                data_dir,
                "--min-rows",
                "10",
                "--save-to",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert "negative_volume" in capsys.readouterr().out
    assert (
        Table(spark, str(tmp_path))
        .read()
        .filter("check_name = 'min_rows'")
        .first()
        .passed
    )
