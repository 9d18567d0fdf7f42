"""Download plans and downloaded archives.

A small archive is one binary row, opened in the task that holds it. A large
one stays in storage: its directory is read by position, and each member is
streamed by a task of its own. Member names are data and are never used as
paths.
"""

from __future__ import annotations

import hashlib
import io
import sys
import zipfile
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.storage import stored

# The functions this module runs inside tasks travel by value, so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_SCHEME = "file:"
CHUNK_BYTES = 32_768

LINES = 10_000
DIRECTORY_SCHEMA = "path string, pos int, member string, error string"
LINE_SCHEMA = "path string, member string, line int, text string"
MEMBER_SCHEMA = "path string, pos int, member string, n_bytes bigint, md5 string, error string"


def download_plan(manifest: DataFrame, present: DataFrame) -> DataFrame:
    """Per distinct (file_id, dest_path): flags merged over repeats, whether
    the destination exists, the action to take and whether other files are
    requested to the same destination."""
    pairs = manifest.groupBy("file_id", "dest_path").agg(
        F.bool_or("overwrite").alias("overwrite"), F.bool_or("unzip").alias("unzip")
    )
    per_dest = manifest.groupBy("dest_path").agg(F.count_distinct("file_id").alias("_n_ids"))
    existing = present.select(F.col("path").alias("_path")).distinct()
    planned = pairs.join(per_dest, "dest_path").join(
        existing, F.concat(F.lit(FILE_SCHEME), F.col("dest_path")) == F.col("_path"), "left"
    )
    exists = F.col("_path").isNotNull()
    action = (
        F.when(~exists, F.lit("download"))
        .when(F.col("overwrite"), F.lit("replace"))
        .otherwise(F.lit("skip"))
    )
    return planned.select(
        "file_id",
        "dest_path",
        "overwrite",
        "unzip",
        exists.alias("exists"),
        action.alias("action"),
        (F.col("_n_ids") > 1).alias("conflict"),
    )


def manifest_conflicts(manifest: DataFrame) -> DataFrame:
    """Destinations that two or more different files are requested to."""
    grouped = manifest.groupBy("dest_path").agg(F.array_sort(F.collect_set("file_id")).alias("file_ids"))
    return grouped.select(
        "dest_path", F.size("file_ids").cast("bigint").alias("n_file_ids"), "file_ids"
    ).where(F.col("n_file_ids") > 1)


def _member_rows(path: str, content: bytes | None) -> list[dict]:
    if not content:
        return [dict(path=path, pos=0, member=None, n_bytes=None, md5=None, error="empty file")]
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            rows = []
            for info in zf.infolist():
                if info.filename.endswith("/"):
                    continue
                digest = hashlib.md5()
                with zf.open(info) as fh:
                    for chunk in iter(lambda: fh.read(CHUNK_BYTES), b""):
                        digest.update(chunk)
                rows.append(
                    dict(
                        path=path,
                        pos=len(rows),
                        member=info.filename,
                        n_bytes=info.file_size,
                        md5=digest.hexdigest(),
                        error=None,
                    )
                )
            return rows
    except Exception as exc:
        return [dict(path=path, pos=0, member=None, n_bytes=None, md5=None, error=f"{type(exc).__name__}: {exc}")]


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows: list[dict] = []
        for path, content in zip(pdf["path"], pdf["content"]):
            rows.extend(_member_rows(path, content))
        yield pd.DataFrame(rows, columns=["path", "pos", "member", "n_bytes", "md5", "error"])


def archive_expand(files: DataFrame) -> DataFrame:
    """One row per member of each zip archive (directory order, from 0) with
    size and MD5; a file that is empty or not a readable zip gives one row with
    an error instead, and never fails the job."""
    return files.select("path", "content").mapInPandas(_expand, MEMBER_SCHEMA)


def _csv_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            if not content:
                continue
            found = []
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for info in zf.infolist():
                        name = info.filename
                        if name.endswith("/"):
                            continue
                        with zf.open(info) as fh:
                            data = fh.read()
                        if name.lower().endswith(".csv"):
                            found.append((path, name, data.decode("utf-8", errors="replace")))
            except Exception:
                continue
            out.extend(found)
        yield pd.DataFrame(out, columns=["path", "member", "text"])


def stored_members(archives: DataFrame) -> DataFrame:
    """The members of zip archives in storage, as `archive_expand` gives them.

    `archives` has `path`, an absolute path or a URI of any file system that
    pyarrow knows. Tasks read the directory at the end of each archive, then
    one member each, a chunk at a time, so neither an archive nor a member has
    to fit in memory. An archive with a member that can't be read gives one row
    with the error of the first such member.
    """
    listed = archives.select("path").distinct().mapInPandas(_directory, DIRECTORY_SCHEMA)
    read = stored(_one_task_each(listed).mapInPandas(_member_digests, MEMBER_SCHEMA), "archive-members")
    broken = read.where("error is not null").groupBy("path").agg(F.min_by("error", "pos").alias("error"))
    failed = broken.selectExpr("path", "0 pos", "string(null) member", "bigint(null) n_bytes", "string(null) md5", "error")
    return read.join(broken, "path", "left_anti").unionByName(failed)


def stored_history_rows(members: DataFrame) -> DataFrame:
    """The rows of `archive_history_rows` for the readable members that `stored_members` found."""
    csv = members.where(F.col("error").isNull() & F.lower("member").endswith(".csv"))
    lines = _one_task_each(csv.select("path", "pos", "member")).mapInPandas(_member_lines, LINE_SCHEMA)
    return _typed_history(lines)


def _one_task_each(members: DataFrame) -> DataFrame:
    """Spread members over tasks by position too, so that those of one large archive run side by side."""
    return members.repartition(members.sparkSession.sparkContext.defaultParallelism * 4, "path", "pos")


def _opened(path: str):
    """A file of any file system, read by position: only the parts asked for are fetched."""
    storage, name = fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)
    return storage.open_input_file(name)


def _files_in(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return [info for info in archive.infolist() if not info.filename.endswith("/")]


def _directory(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for path in (path for pdf in batches for path in pdf["path"]):
        try:
            with _opened(path) as file, zipfile.ZipFile(file) as archive:
                names = [info.filename for info in _files_in(archive)]
        except Exception as exc:
            yield pd.DataFrame({"path": [path], "pos": [0], "member": [None], "error": [f"{type(exc).__name__}: {exc}"]})
            continue
        yield pd.DataFrame({"path": path, "pos": range(len(names)), "member": names, "error": None})


def _member_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for path, pos, name, error in (row for pdf in batches for row in pdf.itertuples(index=False)):
        size, digest = None, hashlib.md5()
        if error is None:
            try:
                with _opened(path) as file, zipfile.ZipFile(file) as archive, archive.open(_files_in(archive)[pos]) as member:
                    for chunk in iter(lambda: member.read(CHUNK_BYTES), b""):
                        digest.update(chunk)
                        size = (size or 0) + len(chunk)
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
        row = (path, pos, name, None, None, error) if error else (path, pos, name, size or 0, digest.hexdigest(), None)
        yield pd.DataFrame([row], columns=["path", "pos", "member", "n_bytes", "md5", "error"])


def _member_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Numbered data lines without the header, in frames of `LINES` lines."""
    for path, pos, name in (row for pdf in batches for row in pdf.itertuples(index=False)):
        with _opened(path) as file, zipfile.ZipFile(file) as archive, archive.open(_files_in(archive)[pos]) as member:
            text = io.TextIOWrapper(member, encoding="utf-8", errors="replace", newline="\n")
            next(text, None)
            data = (line.removesuffix("\n").removesuffix("\r") for line in text)
            numbered = enumerate(filter(None, data), 1)
            while rows := list(islice(numbered, LINES)):
                yield pd.DataFrame({"path": path, "member": name, "line": [n for n, _ in rows], "text": [t for _, t in rows]})


DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
SNAPPED_AT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC$"


def _decimal(c: F.Column) -> F.Column:
    return F.when(c.rlike(DECIMAL), c.try_cast("double"))


def archive_history_rows(files: DataFrame) -> DataFrame:
    """Typed rows of the daily history CSV members inside readable archives.

    Python only lifts each CSV member out of its archive as text; lines are
    split, numbered and typed by Spark. The first line is the header; `line`
    counts the non-empty data lines from 1; a field that does not parse is
    NULL and the row is kept.
    """
    members = files.select("path", "content").mapInPandas(_csv_members, "path string, member string, text string")
    lines = F.transform(F.split(F.col("text"), "\n"), lambda x: F.regexp_replace(x, "\r$", ""))
    data_lines = F.filter(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))), lambda x: F.length(x) > 0)
    numbered = members.select("path", "member", F.posexplode(data_lines).alias("_i", "text"))
    return _typed_history(numbered.withColumn("line", (F.col("_i") + 1).cast("int")))


def _typed_history(lines: DataFrame) -> DataFrame:
    """The typed fields of numbered CSV lines."""
    fields = F.split(F.col("text"), ",")

    def field(i: int) -> F.Column:
        return F.trim(F.try_element_at(fields, F.lit(i)))

    snapped = field(1)
    return lines.select(
        "path",
        "member",
        "line",
        F.when(snapped.rlike(SNAPPED_AT), F.concat(F.substring(snapped, 1, 19), F.lit("Z")).try_cast("timestamp")).alias(
            "snapped_at"
        ),
        _decimal(field(2)).alias("price"),
        _decimal(field(3)).alias("market_cap"),
        _decimal(field(4)).alias("total_volume"),
    )


def unsafe_archive_members(members: DataFrame) -> DataFrame:
    """Members whose names would escape an extraction folder: absolute paths,
    drive letters, or a `..` segment."""
    m = F.col("member")
    unsafe = m.rlike(r"^[/\\]") | m.rlike(r"^[A-Za-z]:") | F.array_contains(F.split(m, r"[/\\]"), "..")
    return members.where(m.isNotNull() & unsafe).select("path", "pos", "member")
