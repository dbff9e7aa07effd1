"""Readers and writers checked by exact round trips: the file tree and the text registry."""

from __future__ import annotations

import hashlib

import pyarrow.parquet as pq
import pytest

from tableharvest.operators import registry as reg
from tableharvest.sources import files, registry_store, tables


def test_file_tree_round_trip(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    stored = tables.stored_files(spark, folder)
    root = str(tmp_path / "tree")
    written = {r["file_path"]: r for r in files.export_files(stored, root).collect()}
    original = {r["file_path"]: r["content"] for r in pq.read_table(f"{folder}/stored_files.parquet").to_pylist()}
    assert set(written) == set(original) and all(r["written"] for r in written.values())
    # Writing again never replaces a stored file.
    assert not any(r["written"] for r in files.export_files(stored, root).collect())
    scanned = {r["file_path"]: r for r in files.scan_files(spark, root).collect()}
    # The binary reader skips empty files; every other file comes back byte for byte.
    assert set(scanned) == {p for p, c in original.items() if len(c) > 0}
    for path, row in scanned.items():
        assert bytes(row["content"]) == original[path]
        assert row["file_size"] == len(original[path])
        assert written[path]["md5"] == hashlib.md5(original[path]).hexdigest()


def test_registry_text_round_trip(spark, data_root, tmp_path):
    typed = reg.read_registry(tables.hash_registry(spark, f"{data_root}/odd"))
    # Spread the history over several part files to check that order survives them.
    target = str(tmp_path / "registry_csv")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled",
                                             "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        registry_store.write_registry_csv(typed, target)
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
    back = reg.read_registry(reg.read_registry_csv(spark, target))
    before = [(r["file_path"], r["hash"], r["download_date"], r["entry_ts"], r["valid"])
              for r in typed.orderBy("entry_seq").collect()]
    after = back.orderBy("entry_seq").collect()
    assert [(r["file_path"], r["hash"], r["download_date"], r["entry_ts"], r["valid"]) for r in after] == before
    assert [r["entry_seq"] for r in after] == list(range(1, len(before) + 1))
    assert len([p for p in (tmp_path / "registry_csv").iterdir() if p.name.endswith(".csv")]) > 1


def test_missing_registry_raises(spark, tmp_path):
    import pytest

    with pytest.raises(Exception):
        reg.read_registry_csv(spark, str(tmp_path / "absent.csv")).count()


def test_crawl_parse_is_stored_once_per_crawl_version(spark, data_root, tmp_path):
    import os
    import shutil

    from tableharvest.plans import discover
    from tableharvest.session import work_path

    folder = tmp_path / "tables"
    folder.mkdir()
    crawl = folder / "crawl_responses.parquet"
    shutil.copy(f"{data_root}/sf0.001/crawl_responses.parquet", crawl)
    first = sorted(discover.stored_pages(spark, str(folder)).select("url", "p.page_title").collect())
    version_dir = work_path(spark, "pages/" + files.content_version(str(crawl)))
    [copy] = files.list_names(version_dir)
    filesystem, marker = files.filesystem_of(f"{version_dir}/{copy}/_SUCCESS")
    written_at = filesystem.get_file_info(marker).mtime_ns
    again = sorted(discover.stored_pages(spark, str(folder)).select("url", "p.page_title").collect())
    assert again == first and files.list_names(version_dir) == [copy]
    assert filesystem.get_file_info(marker).mtime_ns == written_at
    assert first == sorted(discover.parse_crawl(tables.crawl_responses(spark, str(folder)))
                           .select("url", "p.page_title").collect())
    # A rewritten crawl is a new version and gets a parse of its own.
    version = files.content_version(str(crawl))
    os.utime(crawl, ns=(written_at, written_at + 1))
    assert files.content_version(str(crawl)) != version


def test_content_version_of_a_folder(tmp_path):
    import os

    table = tmp_path / "table.parquet"
    (table / "year=d22").mkdir(parents=True)
    (table / "year=d22" / "part-0.parquet").write_bytes(b"one")
    (table / "part-1.parquet").write_bytes(b"two")
    first = files.content_version(str(table))
    assert files.content_version(f"file:{table}") == first
    # A rewritten file, an added file and a missing folder are all told apart.
    stamp = os.stat(table / "part-1.parquet").st_mtime_ns
    os.utime(table / "part-1.parquet", ns=(stamp, stamp + 1_000_000))
    second = files.content_version(str(table))
    assert second != first
    (table / "year=d22" / "part-2.parquet").write_bytes(b"")
    assert files.content_version(str(table)) not in (first, second)
    with pytest.raises(FileNotFoundError):
        files.content_version(str(tmp_path / "absent"))
