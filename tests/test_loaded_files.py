"""Tests for detecting new and modified files using a table's file manifest."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from blotter.scratch import materialise_measured
from blotter.tables import loaded_files
from tests.deliveries import JUNE, MAY, land
from tests.helpers import to_multiset, get_physical_plan


@pytest.fixture
def loaded(warehouse):
    return loaded_files.FileManifest(warehouse.table("silver", "numbers"))


def load(manifest, folder, is_reissue=False):
    """Record a load and return each manifest entry's file name, ``is_reissue`` and ``is_new``."""
    pending = manifest.find_new(str(folder), is_reissue)
    manifest.table.append(manifest.table.spark.range(0), manifest.stage(pending))
    return to_multiset(
        pending.files.select(F.substring_index("path", "/", -1), "is_reissue", "is_new")
    )


def test_find_new_scans_folder_and_manifest_once(loaded, tmp_path):
    land(tmp_path / "in/may.csv", MAY)
    load(loaded, tmp_path / "in")
    june = land(tmp_path / "in/june.csv", JUNE)
    with patch.object(
        loaded_files, "materialise_measured", wraps=materialise_measured
    ) as materialise_spy:
        (path,) = loaded.find_new(str(tmp_path / "in")).paths
    assert path.endswith(june)
    plan = get_physical_plan(materialise_spy.call_args.args[0].select("*"))
    assert plan.count(") Scan parquet") == plan.count(") Scan binaryFile") == 1
    assert plan.count(") Exchange") == 1 and "Broadcast" not in plan


def test_modified_file_replaces_only_entry_with_same_reissue_flag(loaded, tmp_path):
    folder = tmp_path / "in"
    folder_entry = ("", False, False)
    land(folder / "a.csv", MAY, days_old=9)
    load(loaded, folder)
    assert loaded.find_new(str(folder), is_reissue=True) is None
    for days_old, is_reissue in enumerate((True, True, False)):
        land(folder / "a.csv", MAY, days_old)
        expected = [
            folder_entry,
            ("a.csv", is_reissue, True),
            ("a.csv", not is_reissue, False),
        ]
        assert load(loaded, folder, is_reissue) == to_multiset(expected)
        assert loaded.find_new(str(folder), not is_reissue) is None


def test_empty_folder_is_recorded_once_and_other_entries_are_preserved(
    loaded, tmp_path
):
    for force in ("north", "south"):
        land(tmp_path / f"in/{force}/a.csv", MAY)
    load(loaded, tmp_path / "in")
    (tmp_path / "empty").mkdir()
    expected = {("", False, True): 1, ("", False, False): 1, ("a.csv", False, False): 2}
    assert load(loaded, tmp_path / "empty") == expected
    assert loaded.find_new(str(tmp_path / "empty")) is None
