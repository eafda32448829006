"""Test building checksum manifests and verifying directories against them."""

import hashlib

import pytest
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.files import snapshot_files, write_folder
from tests.support.releases import (
    MANIFEST,
    OTHER_FILES,
    make_edited_files,
    manifest_text,
    signed,
)
from wardflow.errors import MissingInputError, UnreadableInputError
from wardflow.plans.releases.manifests import (
    manifest_build,
    manifest_file_status,
    verify_checksums,
)


def test_builds_manifest_in_place_and_verifies_files_on_disk(spark, tmp_path):
    files = (
        make_edited_files()
        | OTHER_FILES
        | {"data/large.csv": bytes(range(256)) * 40_000}
    )
    release_dir = write_folder(tmp_path / "my release [1] 100% é", files)
    assert verify_checksums(spark, release_dir) == 2

    manifest_build(spark, release_dir)
    assert snapshot_files(release_dir) == files | {
        MANIFEST: manifest_text(files).encode()
    }
    assert verify_checksums(spark, release_dir) == 0

    write_folder(release_dir, {"data/_staging.csv": b"no longer empty"})
    assert verify_checksums(spark, release_dir) == 1
    changed_df = manifest_file_status(spark, release_dir).filter("status != 'ok'")
    assert collect_rows(changed_df) == [(0, "data/_staging.csv", "changed", 1)]


@pytest.mark.parametrize("beside", [{}, signed({"data_dictionary.md": b"for all"})])
def test_invalid_release_dir_names_raise_instead_of_being_skipped(
    spark, tmp_path, beside
):
    write_folder(tmp_path, beside)
    for name in ("1", "002", "v1.0.3"):
        write_folder(tmp_path / name, signed(make_edited_files()))
    with pytest.raises(UnreadableInputError, match="2 are not: 002, v1.0.3"):
        verify_checksums(spark, tmp_path)


def test_empty_dir_reports_no_manifest_and_missing_dir_raises(spark, tmp_path):
    assert verify_checksums(spark, tmp_path) == 2
    with pytest.raises(MissingInputError, match="nowhere"):
        verify_checksums(spark, tmp_path / "nowhere")
