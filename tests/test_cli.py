"""Test CLI exit codes, options and saved results."""

import inspect

import pyarrow.parquet as pq
import pytest

from tests.support.files import read_csv_parts, write_folder
from tests.support.releases import make_edited_files
from wardflow.cli import main
from wardflow.jobs import JOBS
from wardflow.schema import PANEL, VITALS

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def release(tmp_path):
    return write_folder(
        tmp_path / "release", make_edited_files((VITALS, 0, {"oxygen_device": "nasal"}))
    )


def test_validate_exit_code_reflects_result(release, capsys):
    assert main(["validate", f"{release}/data"]) == 0
    assert "warning: R30 vitals" in capsys.readouterr().err
    assert main(["validate", f"{release}/data", "--strict"]) == 1
    assert "failed: R30 vitals" in capsys.readouterr().err
    assert main(["validate", release]) == 1
    assert "missing input patients" in capsys.readouterr().err


def test_validate_reports_column_and_value_on_parse_error(tmp_path, capsys):
    write_folder(tmp_path, make_edited_files((VITALS, 0, {"heart_rate": "see chart"})))
    assert main(["validate", f"{tmp_path}/data"]) == 1
    assert (
        "vitals.heart_rate is not of type double: see chart" in capsys.readouterr().err
    )


def test_builds_manifest_and_verifies_checksums(release):
    assert main(["verify-checksums", release]) == 2
    assert main(["run", "manifest_build", release]) == 0
    assert main(["verify-checksums", release]) == 0
    write_folder(release, {"data_dictionary.md": b"changed"})
    assert main(["verify-checksums", release]) == 1


def test_job_parameters_are_exposed_as_cli_options(release, tmp_path):
    data_dir = f"{release}/data"
    out_dir = str(tmp_path)
    assert (
        main(
            [
                "run",
                "build_views",
                data_dir,
                "--out-dir",
                out_dir,
                "--max-patients",
                "-1",
            ]
        )
        == 0
    )
    assert len(read_csv_parts(tmp_path / PANEL.name)[1]) == 14

    main(
        [
            "run",
            "threshold_sweep",
            data_dir,
            "--threshold-pcts",
            "[10, 11]",
            "--result",
            out_dir,
        ]
    )
    assert pq.read_table(tmp_path / "threshold_sweep.parquet")[
        "true_alerts"
    ].to_pylist() == [12, 0]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_job_requires_only_data_dir_and_has_help_text(job, capsys):
    inspect.signature(job).bind(spark=None, data_dir="anywhere")
    with pytest.raises(SystemExit, match="0"):
        main(["run", job.__name__, "--help"])
    assert inspect.getdoc(job).split()[0] in capsys.readouterr().out
