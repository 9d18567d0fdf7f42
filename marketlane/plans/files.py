"""Jobs over requested downloads, downloaded archives and raw HTTP requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.operators import archives as ops
from marketlane.sources import http
from marketlane.sources.tables import read_table
from marketlane.storage import new_work_dir

DOWNLOAD_MANIFEST = "download_manifest"
ARCHIVE_FILES = "archive_files"

# Where a shared file id is downloaded from; `confirm=t` skips the
# large-file interstitial page.
DOWNLOAD_URL = "https://drive.google.com/uc?export=download&id={file_id}&confirm=t"


def download_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    manifest = read_table(spark, tables_dir, DOWNLOAD_MANIFEST)
    present = read_table(spark, tables_dir, ARCHIVE_FILES).select("path")
    return ops.download_plan(manifest, present)


def manifest_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.manifest_conflicts(read_table(spark, tables_dir, DOWNLOAD_MANIFEST))


def archive_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.archive_expand(read_table(spark, tables_dir, ARCHIVE_FILES))


def archive_history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.archive_history_rows(read_table(spark, tables_dir, ARCHIVE_FILES))


def stored_archive_history(archives: DataFrame) -> DataFrame:
    """History rows of archives in storage, however large; `archives` has `path`."""
    return ops.stored_history_rows(ops.stored_members(archives))


def unsafe_archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.unsafe_archive_members(archive_expand(spark, tables_dir))


def bulk_download(spark: SparkSession, tables_dir: str, timeout: float = 10.0) -> DataFrame:
    """Run the download plan into a fresh folder of shared storage.

    Destinations keep their absolute path below that folder; files already
    present are skipped unless their request asks to overwrite.
    """
    plan = download_plan(spark, tables_dir)
    root = new_work_dir(spark, "downloads")
    return http.bulk_download(plan, url_template=DOWNLOAD_URL, dest_root=root, timeout=timeout)


# Headers sent with every API request.
API_HEADERS = {"Accept": "application/json"}


def http_fetch(spark: SparkSession, tables_dir: str, timeout: float = 10.0, attempts: int = 2) -> DataFrame:
    """Fetch again every request URL of the landed responses.

    The answers are written once and read back, so that using them twice
    sends no request twice.
    """
    requests = read_table(spark, tables_dir, "api_responses").select("request_id", "url")
    folder = new_work_dir(spark, "responses")
    http.http_fetch(requests, headers=API_HEADERS, timeout=timeout, attempts=attempts, pause=0.1).write.parquet(folder)
    return spark.read.parquet(folder).withColumn("body_bytes", F.length("body"))
