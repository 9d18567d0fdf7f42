"""HTTP requests and file downloads run inside Spark tasks.

Requests are rows; tasks keep to a common pace and return failures as rows
instead of failing the job. Landing
the responses once (rather than re-reading a lazy fetch) keeps a retried
task or a second action from calling the API again.
"""

from __future__ import annotations

import hashlib
import math
import posixpath
import sys
import time
import urllib.error
import urllib.request
import uuid
import zipfile
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The functions this module runs inside tasks travel by value, so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_SCHEMA = "request_id bigint, url string, status int, body binary, error string, fetched_at timestamp"
DOWNLOAD_SCHEMA = (
    "file_id string, dest_path string, action string, status int, n_bytes bigint, outcome string, error string, "
    "n_members int"
)
CHUNK_BYTES = 32_768
RANGE_BYTES = 64 << 20

# Transport: (method, url, headers, timeout) -> (status, readable body).
Transport = Callable[[str, str, dict, float], tuple[int, object]]
# Clock: the time in seconds, and a function that waits.
Clock = tuple[Callable[[], float], Callable[[float], None]]


def urllib_transport(method: str, url: str, headers: dict, timeout: float):
    request = urllib.request.Request(url, headers=headers, method=method)
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
        return response.status, response
    except urllib.error.HTTPError as err:
        return err.code, err


def _worth_retrying(status: int | None) -> bool:
    """No answer, a rate limit or a server fault may pass; other answers stay."""
    return status is None or status == 429 or status >= 500


def next_slot(now: float, last: float, interval: float, task: int, tasks: int) -> float:
    """The next moment at which a task may send, when all tasks together keep to one request an interval.

    Time is cut into slots of one interval, dealt to the tasks in turn. A slot
    belongs to one task, so the limit holds without any exchange between them,
    however late a task is; a task that is not running leaves its slots unused.
    """
    if not interval:
        return now
    # The first slot not begun yet, and later than that of the last request.
    first = max(math.ceil(now / interval), round(last / interval) + 1)
    return (first + (task - first) % tasks) * interval


def _fetch_partition(
    headers: dict,
    timeout: float,
    min_interval: float,
    attempts: int,
    pause: float,
    tasks: int,
    transport: Transport | None,
    clock: Clock | None = None,
):
    send = transport or urllib_transport

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, sleep = clock or (time.time, time.sleep)
        context = TaskContext.get()
        task = context.partitionId() if context else 0
        last = 0.0
        for pdf in batches:
            for request_id, url in zip(pdf["request_id"], pdf["url"]):
                for attempt in range(attempts):
                    ready = max(now(), last + pause * 2 ** (attempt - 1)) if attempt else now()
                    last = next_slot(ready, last, min_interval, task, tasks)
                    if last > now():
                        sleep(last - now())
                    status, body, error = None, None, None
                    try:
                        status, stream = send("GET", url, headers, timeout)
                        body = stream.read()
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                    if error is None and not _worth_retrying(status):
                        break
                # One response at a time, so that a task holds no more than the largest.
                row = (request_id, url, status, body, error, datetime.now(timezone.utc))
                yield pd.DataFrame([row], columns=["request_id", "url", "status", "body", "error", "fetched_at"])

    return run


def http_fetch(
    requests: DataFrame,
    *,
    headers: dict | None = None,
    partitions: int | None = None,
    timeout: float = 30.0,
    min_interval: float = 0.0,
    attempts: int = 3,
    pause: float = 1.0,
    transport: Transport | None = None,
) -> DataFrame:
    """GET every (request_id, url) row with fixed headers.

    Returns (request_id, url, status, body, error, fetched_at): status is NULL
    when no answer came and `error` says why. Requests are spread over
    `partitions` tasks (one per core unless given), which bounds how many call
    the API at once. `min_interval` is the least number of seconds between two
    requests of the whole cluster, tries included (see `next_slot`); it is kept
    as well as the machines' clocks agree. A request without an answer, or
    answered by 429 or a server fault, is sent up to `attempts` times, after
    `pause` seconds that double each time.
    """
    tasks = partitions or requests.sparkSession.sparkContext.defaultParallelism
    rows = requests.select(F.col("request_id").cast("bigint"), "url").repartition(tasks, "request_id")
    fn = _fetch_partition(dict(headers or {}), timeout, min_interval, attempts, pause, tasks, transport)
    return rows.mapInPandas(fn, RESPONSE_SCHEMA)


def _unpack(storage: fs.FileSystem, archive: str, folder: str) -> int:
    """Write the members of a zip archive as `<folder>/<position>`, and return how many.

    Member names are data: they are listed in `<folder>/names.txt`, one a line
    with line breaks escaped, and never used as paths.
    """
    names = []
    with storage.open_input_file(archive) as file, zipfile.ZipFile(file) as zipped:
        storage.create_dir(folder, recursive=True)
        for info in zipped.infolist():
            if info.is_dir():
                continue
            with zipped.open(info) as member, storage.open_output_stream(f"{folder}/{len(names)}") as out:
                for chunk in iter(lambda: member.read(CHUNK_BYTES), b""):
                    out.write(chunk)
            names.append(info.filename.encode("unicode_escape").decode())
    with storage.open_output_stream(f"{folder}/names.txt") as out:
        out.write("".join(f"{name}\n" for name in names).encode())
    return len(names)


def _resumable(stream) -> bool:
    """Whether an answer tells the version and the whole size of the file that it is a part of."""
    headers = getattr(stream, "headers", None) or {}
    return (headers.get("ETag") or "W/").startswith('"') and (headers.get("Content-Range") or "*")[-1].isdigit()


def _download_partition(url_template: str, dest_root: str, method: str, timeout: float, transport: Transport | None):
    send = transport or urllib_transport

    def present(storage: fs.FileSystem, path: str) -> bool:
        return storage.get_file_info(path).type != fs.FileType.NotFound

    def resumed(storage: fs.FileSystem, url: str, dest: str, stream) -> int:
        """Fetch a file range by range behind what earlier tries have left of it; returns its size."""
        tag, total = stream.headers["ETag"], int(stream.headers["Content-Range"].rpartition("/")[2])
        # Named after the version of the file, so bytes of two versions never meet.
        part = f"{dest}.partial-{hashlib.md5(tag.encode()).hexdigest()}"
        size = storage.get_file_info(part).size or 0
        while size < total:
            if size:
                wanted = {"Range": f"bytes={size}-{size + RANGE_BYTES - 1}", "If-Range": tag}
                status, stream = send(method, url, wanted, timeout)
                if status != 206:
                    raise OSError(f"HTTP {status} for bytes from {size} on")
            with storage.open_append_stream(part) as out:
                for chunk in iter(lambda: stream.read(CHUNK_BYTES), b""):
                    out.write(chunk)
            before, size = size, storage.get_file_info(part).size
            if size == before:
                raise OSError(f"no bytes from {size} on")
        storage.move(part, dest)
        return size

    def one(storage: fs.FileSystem, dest: str, file_id: str, action: str, unzip: bool):
        if action == "skip" or (action == "download" and present(storage, dest)):
            return None, None, "skipped", None, None
        part = f"{dest}.part-{uuid.uuid4().hex}"
        url = url_template.format(file_id=file_id)
        status = size = members = None
        try:
            status, stream = send(method, url, {"Range": f"bytes=0-{RANGE_BYTES - 1}"}, timeout)
            if status == 416 or status == 206 and not _resumable(stream):
                status, stream = send(method, url, {}, timeout)
            if status is None or not 200 <= status <= 299:
                return status, None, "failed", f"HTTP {status}", None
            storage.create_dir(posixpath.dirname(dest), recursive=True)
            if status == 206:
                size = resumed(storage, url, dest, stream)
            else:
                size = 0
                with storage.open_output_stream(part) as out:
                    for chunk in iter(lambda: stream.read(CHUNK_BYTES), b""):
                        out.write(chunk)
                        size += len(chunk)
                storage.move(part, dest)
        except Exception as exc:
            if present(storage, part):
                storage.delete_file(part)
            return status, None, "failed", f"{type(exc).__name__}: {exc}", None
        try:
            members = _unpack(storage, dest, f"{dest}.members") if unzip else None
        except Exception as exc:
            return status, size, "written", f"not unzipped: {type(exc).__name__}: {exc}", None
        return status, size, "written", None, members

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, base = fs.FileSystem.from_uri(dest_root)
        for pdf in batches:
            rows = []
            for file_id, dest_path, action, unzip in pdf.itertuples(index=False):
                if ".." in dest_path.replace("\\", "/").split("/"):
                    done = None, None, "failed", "the destination leaves the download folder", None
                else:
                    dest = posixpath.join(base, dest_path.lstrip("/"))
                    done = one(storage, dest, file_id, action, bool(unzip))
                rows.append((file_id, dest_path, action, *done))
            names = ["file_id", "dest_path", "action", "status", "n_bytes", "outcome", "error", "n_members"]
            yield pd.DataFrame(rows, columns=names)

    return run


def bulk_download(
    plan: DataFrame,
    *,
    url_template: str,
    dest_root: str,
    method: str = "GET",
    partitions: int | None = None,
    timeout: float = 60.0,
    transport: Transport | None = None,
) -> DataFrame:
    """Download every planned file in chunks to shared storage.

    `plan` has (file_id, dest_path, action) with action download, replace or
    skip, and may have `unzip`. Destinations lie below `dest_root`, an absolute
    path or a URI of any file system that pyarrow knows; one with a `..` segment
    fails. Each file streams into a temporary name beside its destination and
    is renamed only on success, so a failure leaves no partial file. A server
    that sends byte ranges of a known version of the file is asked for one range
    after the other; then a failure leaves `<destination>.partial-<version>`, and
    the next run goes on behind it (on file systems that can append). A task
    checks the destination again before writing, since a listing can miss
    empty files. With `unzip`, the members of a downloaded archive are written
    beside it (see `_unpack`) and counted in `n_members`.
    """
    unzip = F.coalesce("unzip", F.lit(False)) if "unzip" in plan.columns else F.lit(False)
    rows = plan.select("file_id", "dest_path", "action", unzip.alias("unzip"))
    # Requests to one destination share a task, so they never race on it.
    rows = rows.repartition(partitions, "dest_path") if partitions else rows.repartition("dest_path")
    fn = _download_partition(url_template, dest_root, method, timeout, transport)
    return rows.mapInPandas(fn, DOWNLOAD_SCHEMA)
