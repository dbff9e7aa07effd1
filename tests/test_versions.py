"""Versioned tables: what one session commits another continues, and only one of two writers wins."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tableharvest import schemas
from tableharvest.sources.versions import VersionConflict, VersionedTable


def _table(spark, root):
    return VersionedTable(spark, root, schemas.REPO_TEXTS, ("path",))


def _rows(spark, *texts):
    return spark.createDataFrame([(t[0], t) for t in texts], "path string, text string")


def _texts(table, version=None):
    return sorted(r["text"] for r in table.read(version).collect())


def test_another_session_continues(spark, tmp_path):
    root = str(tmp_path / "t")
    first = _table(spark, root)
    assert (first.version(), _texts(first)) == (0, [])
    first.append(_rows(spark, "a1", "b1"))
    second = _table(spark.newSession(), f"{root}/")
    assert second.append(_rows(spark.newSession(), "a2"), computed_from=1) == 2
    assert _texts(first) == ["a1", "a2", "b1"]
    assert second.replace(_rows(spark, "c")) == 3
    assert (_texts(first), _texts(first, 2), _texts(first, 0)) == (["c"], ["a1", "a2", "b1"], [])


def test_only_one_writer_claims_a_version(spark, tmp_path):
    table = _table(spark, str(tmp_path))

    def write(text):
        try:
            return table.append(_rows(spark, text), computed_from=0)
        except VersionConflict:
            return None

    with ThreadPoolExecutor(4) as pool:
        won = list(pool.map(write, "abcd"))
    assert sorted(won, key=str) == [1, None, None, None]
    assert _texts(table) == ["abcd"[won.index(1)]]
    with pytest.raises(VersionConflict):
        table.append(_rows(spark, "late"), computed_from=0)
    # Writers whose rows do not depend on the table all get in, one after another.
    with ThreadPoolExecutor(4) as pool:
        assert sorted(pool.map(lambda t: table.append(_rows(spark, t)), "efgh")) == [2, 3, 4, 5]


def test_unfinished_writes_are_not_read(spark, tmp_path):
    table = _table(spark, str(tmp_path))
    _rows(spark, "half").write.partitionBy("path").parquet(f"{tmp_path}/data/write=stopped")
    assert (table.version(), _texts(table)) == (0, [])
