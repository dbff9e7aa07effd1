"""The workbook file tree: scan it as binary rows, export payloads into it.

Paths are always root-relative (``d22/chapter_3/subchapter_305/...``).  The
exporter writes each file to a temporary name and renames it into place, so
a retried task never leaves a partial file, and it never replaces an
existing file unless asked to.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXPORT_SCHEMA = "file_path string, size bigint, md5 string, written boolean"


def _local_path(uri: str) -> str | None:
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    if "://" not in uri:
        return uri
    return None


def filesystem_of(uri: str):
    """The pyarrow filesystem holding ``uri`` and the path inside it (local, ``file:`` or remote)."""
    from pyarrow import fs as pafs

    local = _local_path(uri)
    if local is not None:
        return pafs.LocalFileSystem(), os.path.abspath(local)
    return pafs.FileSystem.from_uri(uri)


def list_names(uri: str) -> list[str]:
    """Names of the entries directly under the folder ``uri``; empty when it does not exist."""
    from pyarrow import fs as pafs

    filesystem, base = filesystem_of(uri)
    if filesystem.get_file_info(base).type != pafs.FileType.Directory:
        return []
    return [info.base_name for info in filesystem.get_file_info(pafs.FileSelector(base))]


def path_exists(uri: str) -> bool:
    """Whether a file or folder exists at ``uri`` (local path, ``file:`` or any pyarrow scheme)."""
    local = _local_path(uri)
    if local is not None:
        return os.path.exists(local)
    from pyarrow import fs as pafs

    filesystem, base = pafs.FileSystem.from_uri(uri)
    return filesystem.get_file_info(base).type != pafs.FileType.NotFound


def read_small(uri: str) -> str:
    """The text of a small file, such as a commit record."""
    return read_bytes(uri).decode()


def read_bytes(uri: str) -> bytes:
    filesystem, path = filesystem_of(uri)
    with filesystem.open_input_stream(path) as stream:
        return stream.read()


def create_once(spark: SparkSession, uri: str, content: str) -> bool:
    """Create a file with ``content`` unless one is there; of several writers exactly one gets True.

    The content is written under another name first, so a reader never sees a part of it.
    """
    tmp = f"{uri}.{uuid.uuid4().hex}"
    local = _local_path(uri)
    if local is not None:
        tmp = _local_path(tmp)
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with open(tmp, "w", encoding="utf-8") as out:
            out.write(content)
        try:
            os.link(tmp, local)  # fails when the name is taken, unlike a rename
            return True
        except FileExistsError:
            return False
        finally:
            os.unlink(tmp)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    source, target = hadoop.Path(tmp), hadoop.Path(uri)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = store.create(source)
    out.write(bytearray(content.encode()))
    out.close()
    if store.rename(source, target):  # a distributed store refuses to rename onto a file
        return True
    store.delete(source, False)
    return False


def content_version(uri: str) -> str:
    """A digest of the file or folder at ``uri``: names, sizes and modification times of its files.

    Equal digests mean the stored data is unchanged, so a result derived from
    it can be reused; a rewrite changes the digest wherever the store reports
    modification times (local, HDFS and object stores do).  Only metadata is
    read.
    """
    from pyarrow import fs as pafs

    filesystem, base = filesystem_of(uri)
    info = filesystem.get_file_info(base)
    if info.type == pafs.FileType.Directory:
        entries = [i for i in filesystem.get_file_info(pafs.FileSelector(base, recursive=True))
                   if i.type == pafs.FileType.File]
    elif info.type == pafs.FileType.File:
        entries = [info]
    else:
        raise FileNotFoundError(uri)
    digest = hashlib.sha256(base.encode())
    for entry in sorted(entries, key=lambda i: i.path):
        digest.update(f"\n{entry.path}\t{entry.size}\t{entry.mtime_ns}".encode())
    return digest.hexdigest()[:24]


def scan_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` as ``file_path, content, file_size, modification_date``.

    Spark's binary reader skips empty files and names starting with ``_`` or
    ``.``; those cannot be stored workbooks anyway.
    """
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    # The reader returns absolute URIs; strip everything up to the root folder.
    root_name = root.rstrip("/").split("/")[-1]
    rel = F.regexp_extract(F.col("path"), rf"/{root_name}/(.*)$", 1)
    return raw.select(
        rel.alias("file_path"), "content", F.col("length").alias("file_size"),
        F.col("modificationTime").alias("modification_date"),
    )


def write_file(root: str, path: str, data: bytes, overwrite: bool = False) -> bool:
    """Write one file under ``root`` in a single step; False when it was there and is kept."""
    local = _local_path(root)
    if local is not None:
        final = os.path.join(local, path)
        if os.path.exists(final) and not overwrite:
            return False
        os.makedirs(os.path.dirname(final), exist_ok=True)
        tmp = f"{final}.tmp-{uuid.uuid4().hex}"
        with open(tmp, "wb") as fh:
            fh.write(data)
        os.replace(tmp, final)
        return True
    from pyarrow import fs as pafs

    filesystem, base = pafs.FileSystem.from_uri(root)
    final = f"{base.rstrip('/')}/{path}"
    if not overwrite and filesystem.get_file_info(final).type != pafs.FileType.NotFound:
        return False
    filesystem.create_dir(final.rsplit("/", 1)[0], recursive=True)
    tmp = f"{final}.tmp-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(tmp) as out:
        out.write(data)
    filesystem.move(tmp, final)
    return True


def with_ownership(files: DataFrame, root: str, overwrite: bool = False) -> DataFrame:
    """``files`` with ``owned``: whether an export may write the path, as no file is there yet or ``overwrite`` is set.

    Store the result before the export.  A task that is repeated then knows the file of
    its first attempt from one that was there before.
    """
    def absent(paths: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in paths:
            yield pd.Series([overwrite or not path_exists(f"{root.rstrip('/')}/{p}") for p in batch])

    return files.withColumn("owned", F.pandas_udf(absent, "boolean")("file_path"))


def export_files(files: DataFrame, root: str, overwrite: bool = False) -> DataFrame:
    """Write ``files(file_path, content)`` under ``root``; one result row per input row.

    ``written`` tells whether the row's bytes are the file's.  With a stored column
    ``owned`` (see ``with_ownership``) it is right even if a task is repeated; without one,
    a repeated task takes its own earlier file for an older one.

    Lazy: the caller materialises the result once (each action would write again,
    harmlessly, since files of others are skipped).
    """
    owned = F.col("owned") if "owned" in files.columns else F.lit(False)

    def write_batches(batches):
        for pdf in batches:
            sizes, digests, written = [], [], []
            for path, data, own in zip(pdf["file_path"], pdf["content"], pdf["owned"]):
                data = bytes(data)
                sizes.append(len(data))
                digests.append(hashlib.md5(data).hexdigest())
                written.append(write_file(root, path, data, overwrite or own))
            yield pd.DataFrame({"file_path": pdf["file_path"], "size": sizes, "md5": digests,
                                "written": written})

    return files.select("file_path", "content", owned.alias("owned")).mapInPandas(write_batches, EXPORT_SCHEMA)


MANIFEST = "file_path string, file_size bigint, modification_date timestamp"


def write_tree(files: DataFrame, root: str) -> None:
    """Write ``files`` (``file_path, content, file_size, modification_date``) as a tree under ``root``/files.

    A manifest beside the tree keeps what a file system loses: times to the microsecond,
    and that an empty file was there at all, which Spark's reader of binary files skips.
    """
    export_files(files, f"{root}/files").write.mode("append").parquet(f"{root}/written")
    files.select("file_path", "file_size", "modification_date").write.mode("append").parquet(f"{root}/manifest")


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(MANIFEST).parquet(f"{root}/manifest")
