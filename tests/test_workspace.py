import pytest
from pyspark.sql.functions import raise_error

from flowgauge.sources import workspace
from flowgauge.sources.workspace import Workspace


def rows(spark, *values):
    return spark.createDataFrame(
        list(values), "key STRING, stamp INT, value STRING"
    ).coalesce(1)


def content(table) -> dict:
    return {row.key: row.value for row in table.read().collect()}


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    table = Workspace(spark, tmp_path).table("things", ["key"])
    table.replace(rows(spark, ("a", 1, "kept")))
    failing_df = rows(spark, ("a", 2, "lost")).withColumn(
        "value", raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df)
    (tmp_path / "tables/things/00000007-changes").mkdir()
    assert content(table) == {"a": "kept"}
    table.upsert(rows(spark, ("b", 1, "new")))
    assert content(Workspace(spark, tmp_path).table("things", ["key"])) == {
        "a": "kept",
        "b": "new",
    }


@pytest.mark.parametrize(
    ("order", "winner"), [((), "written last"), (["stamp"], "stamped last")]
)
@pytest.mark.parametrize(
    ("rewrite_at", "compacted"), [(0, "00000004"), (100, "00000004-all-changes")]
)
def test_compaction_preserves_rows(
    spark, tmp_path, monkeypatch, order, winner, rewrite_at, compacted
):
    monkeypatch.setattr(workspace, "_MOST_CHANGE_SETS", 2)
    monkeypatch.setattr(workspace, "_REWRITE_AT_SHARE", rewrite_at)
    table = Workspace(spark, tmp_path).table("things", ["key"], order)
    table.replace(rows(spark, ("a", 9, "stamped last"), ("b", 1, "untouched")))
    expected = {"a": winner, "b": "untouched"}
    for key in "cde":
        table.upsert(rows(spark, ("a", 5, "written last"), (key, 1, "new")))
        expected[key] = "new"
        assert content(table) == expected
    assert (tmp_path / "tables/things" / compacted).is_dir()
    assert sorted(Workspace(spark, tmp_path).read_table("things").collect()) == sorted(
        table.read().collect()
    )


def test_missing_outputs(spark, tmp_path):
    ws = Workspace(spark, tmp_path)
    assert ws.read_document("nothing.json") is None
    assert not ws.table("nothing").exists()
    with pytest.raises(FileNotFoundError):
        ws.read_table("nothing")


def test_reads_latest_document_and_retains_older_versions(spark, tmp_path):
    ws = Workspace(spark, tmp_path / "a folder with spaces")
    for version in (1, 2):
        ws.write_document("note.json", {"number": version, "text": "Grésil"})
    assert ws.read_document("note.json") == {"number": 2, "text": "Grésil"}
    assert len(list(ws.report("note.json").newest_first())) == 2
