"""The ``paged_feed`` data source: one row per request, fetched in parallel on the executors.

Either specify a feed and let the source paginate through it::

    register_paged_feed(spark)
    pages = (
        spark.read.format("paged_feed")
        .options(endpoint=url, feed_name="vaccination", run_id=7)
        .load()
    )

or pass ``load`` a folder of Parquet files that list the requests, for one task per file.
``page_size`` and ``timeout`` (seconds) apply to both modes.

A feed is fetched in full, or up to ``limit`` records if set. Its pages are distributed round-robin
across ``connections`` tasks. A task stops at its first empty page, or after ``max_failures``
consecutive failed requests, at which point the feed is assumed to be down.
"""

import hashlib
import re
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedlens.feeds import PAGE_SIZE
from feedlens.functions.calendar import utc_now
from feedlens.schemas import PAGES, REQUESTS, to_ddl
from feedlens.sources.fetchers import (
    Fetcher,
    PageRequest,
    PageResponse,
    fetch_over_http,
    resolve_uri,
)
from feedlens.sources.pages import HTTP_OK

FORMAT = "paged_feed"
TIMEOUT_SECONDS = 30.0
CONNECTIONS = 4
MAX_FAILURES = 5

# A task flushes its buffered pages to Spark as soon as either threshold is reached.
_BATCH_CHARACTERS = 2**21
_BATCH_PAGES = 1000


class _PageReader(DataSourceReader):
    def __init__(self, options: dict[str, str], fetcher: Fetcher, schema: StructType):
        self.options = options
        self.fetcher = fetcher
        self.schema = to_arrow_schema(schema)
        self.page_size = int(options.get("page_size", PAGE_SIZE))
        self.timeout = float(options.get("timeout", TIMEOUT_SECONDS))

    def fetch(self, request: PageRequest) -> tuple:
        """Fetch one page and return its row, timestamped at the start of the request."""
        requested_at = utc_now()
        try:
            response = self.fetcher(request, self.timeout)
        except OSError:
            response = PageResponse(None, None)
        request_values = (getattr(request, column) for column in REQUESTS)
        return *request_values, response.http_status, requested_at, response.body

    def rows(self, partition: InputPartition) -> Iterator[tuple]:
        """Yield one row for each request in the partition."""
        raise NotImplementedError

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        # Yield Arrow batches: given single rows, Spark buffers 10,000 regardless of body size.
        batch, char_count = [], 0
        for row in self.rows(partition):
            batch.append(row)
            char_count += len(row[-1] or "")
            if char_count >= _BATCH_CHARACTERS or len(batch) >= _BATCH_PAGES:
                yield self._as_arrow(batch)
                batch, char_count = [], 0
        if batch:
            yield self._as_arrow(batch)

    def _as_arrow(self, rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*rows)), schema=self.schema)


class _EndpointReader(_PageReader):
    """Reader that paginates through a single endpoint."""

    def __init__(self, options: dict[str, str], fetcher: Fetcher, schema: StructType):
        super().__init__(options, fetcher, schema)
        self.limit = int(options.get("limit") or 2**63 - 1)
        self.max_failures = int(options.get("max_failures", MAX_FAILURES))

    def partitions(self) -> list[InputPartition]:
        offsets = range(0, self.limit, self.page_size)
        num_partitions = int(self.options.get("connections", CONNECTIONS))
        return [
            InputPartition(offsets[i::num_partitions]) for i in range(num_partitions)
        ]

    def rows(self, partition: InputPartition) -> Iterator[tuple]:
        failures = 0
        for offset in partition.value:
            yield (row := self.fetch(self._request(offset)))
            *_, status, _, body = row
            array_match = status == HTTP_OK and re.match(
                r"\s*\[\s*(\]\s*\Z)?", body or ""
            )
            failures = (
                0 if array_match and body.rstrip().endswith("]") else failures + 1
            )
            if (array_match and array_match[1]) or failures >= self.max_failures:
                return

    def _request(self, offset: int) -> PageRequest:
        run_id = int(self.options["run_id"])
        feed_name = self.options["feed_name"]
        digest = hashlib.sha256(f"{run_id}/{feed_name}/{offset}".encode()).digest()
        page_id = int.from_bytes(digest[:8]) >> 1
        size = min(self.page_size, self.limit - offset)
        return PageRequest(
            page_id, run_id, feed_name, self.options["endpoint"], offset, size
        )


class _RequestListReader(_PageReader):
    """Reader that executes the requests listed in the Parquet files under ``path``."""

    def partitions(self) -> list[InputPartition]:
        filesystem, path = resolve_uri(self.options["path"])
        listing = filesystem.get_file_info(FileSelector(path, recursive=True))
        return [
            InputPartition(f.path)
            for f in listing
            if f.is_file and f.extension == "parquet"
        ]

    def rows(self, partition: InputPartition | None) -> Iterator[tuple]:
        # When a source has no partitions, Spark calls read() once with None.
        if partition is None:
            return
        filesystem, _ = resolve_uri(self.options["path"])
        with pq.ParquetFile(partition.value, filesystem=filesystem) as request_file:
            for batch in request_file.iter_batches(columns=list(REQUESTS)):
                for row in batch.to_pylist():
                    yield self.fetch(PageRequest(**row, page_size=self.page_size))


def register_paged_feed(
    spark: SparkSession, fetcher: Fetcher = fetch_over_http, name: str = FORMAT
) -> None:
    """Register a data source so that ``spark.read.format(name)`` fetches pages with ``fetcher``.

    Requests are not retried. A failed request yields a page with no records and does not abort
    the others.
    """

    class PagedFeed(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return to_ddl(PAGES)

        def reader(self, schema) -> DataSourceReader:
            reader_cls = (
                _RequestListReader if "path" in self.options else _EndpointReader
            )
            return reader_cls(dict(self.options), fetcher, schema)

    spark.dataSource.register(PagedFeed)


def register_private_format(spark: SparkSession, fetcher: Fetcher) -> str:
    """Register ``fetcher`` under a unique format name, without overriding ``paged_feed``."""
    name = f"{FORMAT}_{uuid4().hex}"
    register_paged_feed(spark, fetcher, name)
    return name
