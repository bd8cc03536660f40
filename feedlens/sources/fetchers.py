"""Page fetchers that run on the executors and handle one page request per call."""

import re
import zlib
from bisect import bisect_left
from collections.abc import Callable
from http.client import HTTPException
from typing import NamedTuple
from urllib import error, parse, request

import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from feedlens.storage.folders import Folder

_SHARD_BYTES = 128 * 1024 * 1024
_PAGE_OVERHEAD_BYTES = 500

# Cap row groups at 1 MB of stored data or 64 rows (one per feed page), checked after every row.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 1024 * 1024,
    "parquet.block.row.count.limit": 64,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


class PageRequest(NamedTuple):
    page_id: int
    run_id: int
    feed_name: str
    source_endpoint: str
    page_offset: int
    page_size: int


class PageResponse(NamedTuple):
    http_status: int | None
    body: str | None


# Takes a request and a timeout in seconds. Raises OSError if no response is received.
Fetcher = Callable[[PageRequest, float], PageResponse]


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI, whose path is not percent-encoded."""
    return FileSystem.from_uri(parse.quote(re.sub("^s3a:", "s3:", uri), safe=":/@="))


def fetch_over_http(page: PageRequest, timeout: float) -> PageResponse:
    """Fetch a page from a Socrata endpoint, ordered by row ID so that pages do not overlap."""
    pagination_params = {
        "$order": ":id",
        "$offset": page.page_offset,
        "$limit": page.page_size,
    }
    query = parse.urlencode(pagination_params)
    separator = "&" if "?" in page.source_endpoint else "?"
    try:
        with request.urlopen(
            page.source_endpoint + separator + query, timeout=timeout
        ) as response:
            return PageResponse(
                response.status, response.read().decode("utf-8-sig", "replace")
            )
    except error.HTTPError as http_error:
        try:
            return PageResponse(
                http_error.code, http_error.read().decode("utf-8-sig", "replace")
            )
        except (HTTPException, OSError):
            return PageResponse(http_error.code, None)
    except HTTPException as exc:
        raise ConnectionError(str(exc)) from exc


class _RowGroup(NamedTuple):
    last_page_id: int
    file: str
    number: int


class ArchiveFetcher:
    """Replays archived pages to simulate a fetch without calling the remote service.

    Pages are hash-sharded and sorted by page ID into small row groups. A task caches one row group
    at a time, and reads each only once if its requests are ordered by shard and page ID.
    """

    def __init__(self, uri: str, num_shards: int):
        self.uri = uri
        self.shards = num_shards
        self._open_shard: int | None = None
        self._files: dict[str, pq.ParquetFile] = {}
        self._groups: list[_RowGroup] = []
        self._open_group: _RowGroup | None = None
        self._answers: dict[int, PageResponse] = {}

    @classmethod
    def record(cls, pages: DataFrame, folder: Folder) -> "ArchiveFetcher":
        """Archive ``pages`` in a new folder and return a fetcher that reads from it."""
        page_bytes = coalesce(octet_length("body"), lit(0)) + _PAGE_OVERHEAD_BYTES
        total_bytes = pages.agg(F.sum(page_bytes)).first()[0] or 0
        num_shards = max(
            folder.spark.sparkContext.defaultParallelism, total_bytes // _SHARD_BYTES
        )
        (
            pages.withColumn("shard", crc32(col("page_id").cast("string")) % num_shards)
            .repartition(num_shards, "shard")
            .sortWithinPartitions("shard", "page_id")
            .write.options(**_SMALL_ROW_GROUPS)
            .partitionBy("shard")
            .parquet(folder.path)
        )
        return cls(folder.uri, num_shards)

    def __call__(self, page: PageRequest, timeout: float) -> PageResponse:
        try:
            response = None if page.page_id is None else self._find(page.page_id)
        except OSError as exc:
            # A storage error must fail the task rather than be treated as a missing response.
            raise RuntimeError(
                f"Could not read page {page.page_id} in {self.uri}"
            ) from exc
        if response is None or response.http_status is None:
            raise TimeoutError(
                f"No answer for page {page.page_id} within {timeout} seconds"
            )
        return response

    def _find(self, page_id: int) -> PageResponse | None:
        self._open(zlib.crc32(str(page_id).encode()) % self.shards)
        index = bisect_left(self._groups, page_id, key=lambda group: group.last_page_id)
        if index == len(self._groups):
            return None
        if (group := self._groups[index]) != self._open_group:
            columns = ["page_id", *PageResponse._fields]
            rows = self._files[group.file].read_row_group(
                group.number, columns, use_threads=False
            )
            self._answers = {
                row.pop("page_id"): PageResponse(**row) for row in rows.to_pylist()
            }
            self._open_group = group
        return self._answers.get(page_id)

    def _open(self, shard: int) -> None:
        if shard == self._open_shard:
            return
        fs, path = resolve_uri(f"{self.uri}/shard={shard}")
        listing = fs.get_file_info(FileSelector(path, allow_not_found=True))
        paths = [entry.path for entry in listing if entry.extension == "parquet"]
        self._files = {path: pq.ParquetFile(path, filesystem=fs) for path in paths}
        groups = []
        for path, file in self._files.items():
            id_col_index = file.schema.names.index("page_id")
            for group_index in range(file.num_row_groups):
                last_page_id = (
                    file.metadata.row_group(group_index)
                    .column(id_col_index)
                    .statistics.max
                )
                groups.append(_RowGroup(last_page_id, path, group_index))
        self._groups, self._open_shard = sorted(groups), shard
