"""HTTP fetches and chunked downloads with a fake transport (no network, no
server). URLs, ids and bodies here are made up for the tests."""

import io
import os
import random
import sys
import uuid
import zipfile
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark import cloudpickle

from marketlane.sources import http

# Python workers cannot import this test module; ship its functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeResponse(io.BytesIO):
    pass


def fake_transport(method, url, headers, timeout):
    if "fail" in url:
        raise ConnectionError("made-up connection failure")
    if "missing" in url:
        return 404, FakeResponse(b"not found")
    if "broken" in url:

        class Broken(io.BytesIO):
            def read(self, n=-1):
                data = super().read(n)
                if not data:
                    raise OSError("made-up stream cut")
                return data

        return 200, Broken(b"partial bytes")
    if "zipped" in url:
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zf:
            zf.writestr("../../etc/outside", "a")
            zf.writestr("prices.csv", "b" * 100_000)
        return 200, FakeResponse(archive.getvalue())
    return 200, FakeResponse(f"body of {url}".encode())


def test_http_fetch_returns_failures_as_rows(spark):
    requests = spark.createDataFrame(
        [(1, "https://api.example.test/ok"), (2, "https://api.example.test/fail"), (3, "https://api.example.test/missing")],
        "request_id long, url string",
    )
    out = {r.request_id: r for r in http.http_fetch(requests, transport=fake_transport, partitions=2).collect()}
    assert out[1].status == 200 and bytes(out[1].body) == b"body of https://api.example.test/ok"
    assert out[2].status is None and "ConnectionError" in out[2].error
    assert out[3].status == 404 and out[3].error is None


@pytest.fixture()
def dest_root(scratch_dir):
    root = os.path.join(scratch_dir, f"downloads-{uuid.uuid4().hex}")
    os.makedirs(root)
    return root


def test_bulk_download_skips_replaces_and_leaves_no_partial_file(spark, dest_root):
    existing = os.path.join(dest_root, "landing", "kept.zip")
    os.makedirs(os.path.dirname(existing))
    with open(existing, "wb") as fh:
        fh.write(b"old")
    replaced = os.path.join(dest_root, "landing", "replaced.zip")
    with open(replaced, "wb") as fh:
        fh.write(b"old")
    plan = spark.createDataFrame(
        [
            ("id-new", "/landing/new.zip", "download"),
            ("id-kept", "/landing/kept.zip", "skip"),
            ("id-replaced", "/landing/replaced.zip", "replace"),
            ("id-fail", "/landing/fail.zip", "download"),
            ("id-broken", "/landing/broken.zip", "download"),
            ("id-missing", "/landing/missing.zip", "download"),
            ("id-above", "/landing/../../escaped.txt", "download"),
            ("id-back", "..\\escaped.txt", "download"),
        ],
        "file_id string, dest_path string, action string",
    )
    out = {
        r.file_id: r
        for r in http.bulk_download(
            plan, url_template="https://files.example.test/{file_id}", dest_root=dest_root, transport=fake_transport
        ).collect()
    }
    assert out["id-new"].outcome == "written"
    with open(os.path.join(dest_root, "landing", "new.zip"), "rb") as fh:
        assert fh.read() == b"body of https://files.example.test/id-new"
    assert out["id-kept"].outcome == "skipped"
    with open(existing, "rb") as fh:
        assert fh.read() == b"old"
    assert out["id-replaced"].outcome == "written"
    with open(replaced, "rb") as fh:
        assert fh.read() == b"body of https://files.example.test/id-replaced"
    for failed in ("id-fail", "id-broken", "id-missing", "id-above", "id-back"):
        assert out[failed].outcome == "failed"
    names = os.listdir(os.path.join(dest_root, "landing"))
    assert sorted(names) == ["kept.zip", "new.zip", "replaced.zip"]
    assert os.listdir(dest_root) == ["landing"] and not os.path.exists(os.path.join(dest_root, "..", "escaped.txt"))


def test_bulk_download_to_a_uri_unpacks_archives_by_position(spark, dest_root):
    plan = spark.createDataFrame(
        [("zipped", "/a/history.zip", "download", True), ("page", "/a/page.zip", "download", True)],
        "file_id string, dest_path string, action string, unzip boolean",
    )
    done = http.bulk_download(plan, url_template="https://x.test/{file_id}", dest_root=f"file:{dest_root}", transport=fake_transport)
    out = {r.file_id: r for r in done.collect()}
    assert out["zipped"].outcome == "written" and out["zipped"].n_members == 2
    assert out["page"].outcome == "written" and "not unzipped" in out["page"].error
    folder = os.path.join(dest_root, "a", "history.zip.members")
    assert sorted(os.listdir(folder)) == ["0", "1", "names.txt"]
    with open(os.path.join(folder, "names.txt")) as fh:
        assert fh.read() == "../../etc/outside\nprices.csv\n"
    assert os.path.getsize(os.path.join(folder, "1")) == 100_000


def test_http_fetch_tries_again_after_a_passing_fault(spark):
    tries = []

    def flaky(method, url, headers, timeout):
        tries.append(url)
        return (503, FakeResponse(b"busy")) if len(tries) < 3 else (200, FakeResponse(b"ok"))

    requests = spark.createDataFrame([(1, "https://api.example.test/x")], "request_id long, url string")
    assert [r.status for r in http.http_fetch(requests, transport=flaky, partitions=1, pause=0.0).collect()] == [200]


def test_downloads_with_another_method(spark, dest_root):
    def echo(method, url, headers, timeout):
        return 200, FakeResponse(method.encode())

    plan = spark.createDataFrame([("a", "/a.txt", "download")], "file_id string, dest_path string, action string")
    http.bulk_download(plan, url_template="https://x.test/{file_id}", dest_root=dest_root, method="POST", transport=echo).collect()
    with open(os.path.join(dest_root, "a.txt"), "rb") as fh:
        assert fh.read() == b"POST"


def test_cut_off_download_resumes_where_it_stopped(dest_root, monkeypatch):
    """An invented server that sends ranges, cuts every connection and at times refuses."""
    monkeypatch.setattr(http, "RANGE_BYTES", 100_000)
    content, asked = random.Random(1).randbytes(450_000), []

    def cut(method, url, headers, timeout):
        if len(asked) % 4 == 3:
            asked.append(None)
            raise ConnectionError("made-up connection failure")
        start, end = map(int, headers["Range"].removeprefix("bytes=").split("-"))
        asked.append(start)
        answer = FakeResponse(content[start : end + 1][:70_000])
        answer.headers = {"ETag": '"v1"', "Content-Range": f"bytes {start}-{end}/{len(content)}"}
        return 206, answer

    plan = pd.DataFrame({"file_id": ["a"], "dest_path": ["/a.bin"], "action": ["download"], "unzip": [False]})
    run = http._download_partition("https://x.test/{file_id}", dest_root, "GET", 1.0, cut)
    outcomes = [next(run(iter([plan])))["outcome"][0] for _ in range(4)]
    assert outcomes == ["failed", "failed", "written", "skipped"]
    with open(os.path.join(dest_root, "a.bin"), "rb") as fh:
        assert fh.read() == content
    # Only the first range is asked for again, to learn the version of the file.
    starts = [start for start in asked if start]
    assert starts == sorted(set(starts)) and os.listdir(dest_root) == ["a.bin"]


@pytest.mark.parametrize("tasks", [1, 3, 16])
def test_all_tasks_together_keep_the_interval(monkeypatch, tasks):
    """Tasks with clocks of their own, answers of any delay and faults that are tried again."""
    interval, sent, pick = 0.5, [], random.Random(tasks)
    for task in range(tasks):
        time = [pick.uniform(1000, 1003)]

        def wait(seconds, time=time):
            time[0] += seconds

        def answer(method, url, headers, timeout, time=time):
            sent.append(time[0])
            time[0] += pick.choice([0.01, 0.3, 0.5, 2.7])
            return pick.choice([200, 503]), FakeResponse(b"x")

        monkeypatch.setattr(http.TaskContext, "get", lambda task=task: SimpleNamespace(partitionId=lambda: task))
        run = http._fetch_partition({}, 1.0, interval, 3, 0.1, tasks, answer, (lambda time=time: time[0], wait))
        answers = list(run(iter([pd.DataFrame({"request_id": range(20), "url": ["u"] * 20})])))
        assert [len(a) for a in answers] == [1] * 20
    sent.sort()
    assert len(sent) > 20 * tasks and min(b - a for a, b in zip(sent, sent[1:])) > interval - 1e-6
