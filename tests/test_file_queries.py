"""Download planning and archive jobs against plain-Python computations."""

import hashlib
import io
import os
import re
import tracemalloc
import zipfile
from datetime import datetime, timezone

import pandas as pd
import pytest

import brute
from marketlane.operators import archives as archives_ops
from marketlane.plans import files
from test_market_queries import check, keyed

SCALES = ["sf0.01", "odd", "sf0.1"]


@pytest.fixture(scope="module", params=SCALES)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_download_plan_and_conflicts(spark, folder):
    manifest = brute.read_rows(os.path.join(folder, "download_manifest.parquet"))
    present = {r["path"] for r in brute.read_rows(os.path.join(folder, "archive_files.parquet"))}
    pairs, dests = {}, {}
    for m in manifest:
        p = pairs.setdefault((m["file_id"], m["dest_path"]), dict(overwrite=False, unzip=False))
        p["overwrite"] |= m["overwrite"]
        p["unzip"] |= m["unzip"]
        dests.setdefault(m["dest_path"], set()).add(m["file_id"])
    for (fid, dest), p in pairs.items():
        p["exists"] = "file:" + dest in present
        p["action"] = "download" if not p["exists"] else "replace" if p["overwrite"] else "skip"
        p["conflict"] = len(dests[dest]) > 1
    check(pairs, keyed(files.download_plan(spark, folder), ["file_id", "dest_path"]),
          ["overwrite", "unzip", "exists", "action", "conflict"])
    conflicts = {(d,): dict(n_file_ids=len(ids), file_ids=sorted(ids)) for d, ids in dests.items() if len(ids) > 1}
    check(conflicts, keyed(files.manifest_conflicts(spark, folder), ["dest_path"]), ["n_file_ids", "file_ids"])


def expand(folder):
    members, csv_rows = {}, {}
    for f in brute.read_rows(os.path.join(folder, "archive_files.parquet")):
        path, content = f["path"], f["content"]
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                found = []
                for info in zf.infolist():
                    if info.filename.endswith("/"):
                        continue
                    data = zf.read(info)
                    found.append((info.filename, data))
        except Exception:
            members[(path, 0)] = dict(member=None, n_bytes=None, md5=None, error=True)
            continue
        for pos, (name, data) in enumerate(found):
            members[(path, pos)] = dict(member=name, n_bytes=len(data), md5=hashlib.md5(data).hexdigest(), error=None)
            if name.lower().endswith(".csv"):
                lines = [x.rstrip("\r") for x in data.decode("utf-8", "replace").split("\n")[1:]]
                for i, line in enumerate([x for x in lines if x], 1):
                    csv_rows[(path, name, i)] = parse_history_line(line)
    return members, csv_rows


def number(text):
    if text is None or not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", text.strip()):
        return None
    return float(text.strip())


def parse_history_line(line):
    parts = line.split(",") + [None] * 4
    snapped = None
    s = (parts[0] or "").strip()
    if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC", s):
        try:
            snapped = datetime.strptime(s[:19], "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
        except ValueError:
            snapped = None
    return dict(snapped_at=snapped, price=number(parts[1]), market_cap=number(parts[2]), total_volume=number(parts[3]))


def test_archive_expand_history_and_unsafe_members(spark, folder):
    members, csv_rows = expand(folder)
    actual = keyed(files.archive_expand(spark, folder), ["path", "pos"])
    for r in actual.values():
        r["error"] = True if r["error"] is not None else None
    check(members, actual, ["member", "n_bytes", "md5", "error"])
    check(csv_rows, keyed(files.archive_history_rows(spark, folder), ["path", "member", "line"]),
          ["snapped_at", "price", "market_cap", "total_volume"])
    unsafe = {}
    for (path, pos), m in members.items():
        name = m["member"]
        if name is None:
            continue
        if name[:1] in ("/", "\\") or re.match(r"[A-Za-z]:", name) or ".." in re.split(r"[/\\]", name):
            unsafe[(path, pos)] = dict(member=name)
    check(unsafe, keyed(files.unsafe_archive_members(spark, folder), ["path", "pos"]), ["member"])


def test_stored_archives_are_read_member_by_member(spark, folder, scratch_dir):
    members, csv_rows = expand(folder)
    stored = {}
    for i, f in enumerate(brute.read_rows(os.path.join(folder, "archive_files.parquet"))):
        path = os.path.join(scratch_dir, f"{os.path.basename(folder)}-{i}.zip")
        with open(path, "wb") as fh:
            fh.write(f["content"] or b"")
        stored[f["path"]] = path if i % 2 else f"file://{path}"
    archives = spark.createDataFrame([(p,) for p in stored.values()], "path string")
    found = archives_ops.stored_members(archives)
    actual = keyed(found, ["path", "pos"])
    for r in actual.values():
        r["error"] = True if r["error"] is not None else None
    check({(stored[p], n): m for (p, n), m in members.items()}, actual, ["member", "n_bytes", "md5", "error"])
    check({(stored[p], *rest): r for (p, *rest), r in csv_rows.items()},
          keyed(archives_ops.stored_history_rows(found), ["path", "member", "line"]),
          ["snapped_at", "price", "market_cap", "total_volume"])


def test_only_parts_of_a_stored_archive_are_in_memory(tmp_path, monkeypatch):
    """A made-up archive of 64 MB members, read with 40 MB of Python memory at most."""
    path = str(tmp_path / "large.zip")
    with zipfile.ZipFile(path, "w") as zf:
        for name in ("a.csv", "b.bin"):
            with zf.open(name, "w") as member:
                for _ in range(64):
                    member.write(b"2024-01-01 00:00:00 UTC,1,2,3\n" * (2**20 // 30))
    tracemalloc.start()
    (listed,) = archives_ops._directory(iter([pd.DataFrame({"path": [path]})]))
    digests = pd.concat(archives_ops._member_digests(iter([listed])))
    lines = sum(len(frame) for frame in archives_ops._member_lines(iter([listed[["path", "pos", "member"]][:1]])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert list(digests["n_bytes"]) == [64 * (2**20 // 30) * 30] * 2 and lines == 64 * (2**20 // 30) - 1
    assert peak < 40 * 2**20
