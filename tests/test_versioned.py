"""Versioned tables: numbering, idempotent rewrites and reads of earlier versions."""

from estela.sources import versioned


def test_versions_number_switch_and_replay(spark, tmp_path):
    root = str(tmp_path / "table")
    schema = "k string, v int"
    assert versioned.read_current(spark, root) is None
    first = versioned.write_version(spark.createDataFrame([("a", 1)], schema), root)
    second = versioned.write_version(spark.createDataFrame([("a", 2)], schema), root)
    assert sorted(versioned.committed_versions(spark, root)) == [0, 1]
    assert [r.v for r in versioned.read_current(spark, root).collect()] == [2]
    again = versioned.write_version(spark.createDataFrame([("a", 99)], schema), root, version=1)
    assert again.rsplit("/", 1)[-1] == second.rsplit("/", 1)[-1]
    assert [r.v for r in versioned.read_current(spark, root).collect()] == [2]
    assert [r.v for r in versioned.read_before(spark, root, 1).collect()] == [1]
    assert versioned.read_before(spark, root, 0) is None
    assert first != second


def test_uncommitted_and_unwanted_folders_are_passed_over(spark, tmp_path):
    for name, committed in (("v=3-b", True), ("v=3-a", True), ("v=4-a", False), ("v=1-a", True), ("other", True), ("b=9-a", True)):
        (tmp_path / name).mkdir()
        if committed:
            (tmp_path / name / "_SUCCESS").touch()
    names = lambda found: [(number, path.rsplit("/", 1)[-1]) for number, path in found]
    assert names(versioned.committed_folders(spark, str(tmp_path), "v=")) == [(3, "v=3-a"), (1, "v=1-a")]
    assert versioned.latest_version(spark, str(tmp_path))[0] == 3
    assert versioned.latest_version(spark, str(tmp_path), below=3)[0] == 1
    assert versioned.latest_version(spark, str(tmp_path), below=1) is None
    asked = []
    assert next(versioned.committed_folders(spark, str(tmp_path), "v=", lambda n, _: asked.append(n) or n < 4))[0] == 3
    assert asked == [4, 3]
