"""Paginated REST API as a Spark data source.

`spark.read.format("rest_pages")` reads one entity.  On the driver the
reader fetches the first page to learn `total` and splits the page range
into input partitions; executors fetch their pages in parallel, each with
retries and exponential backoff, and emit one row per record.  The number
of partitions bounds the concurrency against the API.

Options: base_url, entity, limit (100), paging ("skip" sends ?skip=&limit=,
"page" sends ?page=&limit=), records_key (default: the entity, falling back
to "data"), api_key, timeout (30 s), max_attempts (5), backoff_seconds (2),
pages_per_partition (10), and on_error ("fail" or "skip": a page that still
fails after its retries either fails the read or is reported in
fetch_error).  base_url may be a file: URL that all executors can read, with
saved pages named like their requests, for instance orders?skip=0&limit=100.

Retry rules: 429 and 5xx responses, timeouts, connection errors and
unparseable bodies are retried, waiting backoff * 2^(attempt-1) seconds (an
integer Retry-After header on 429 replaces the wait); any other 4xx fails
at once.
"""

from __future__ import annotations

import json
import math
import time
import urllib.error
import urllib.request
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "entity string, page_skip int, record_index int, record string, fetch_error string"


class FetchError(Exception):
    """A page that could not be fetched."""

    def __init__(self, message: str, retryable: bool, retry_after: float | None = None):
        super().__init__(message)
        self.retryable = retryable
        self.retry_after = retry_after


@dataclass
class Response:
    status: int | None
    headers: dict
    body: str | None


class HttpTransport:
    """Plain GET with an API-key header."""

    def __init__(self, options: dict):
        self.api_key = options.get("api_key")
        self.timeout = float(options.get("timeout", 30))

    def get(self, url: str, attempt: int) -> Response:
        request = urllib.request.Request(url, headers={"X-API-Key": self.api_key} if self.api_key else {})
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as resp:
                status = 200 if resp.status is None else resp.status  # files have no status
                return Response(status, dict(resp.headers), resp.read().decode("utf-8"))
        except urllib.error.HTTPError as err:
            return Response(err.code, dict(err.headers or {}), None)
        except (urllib.error.URLError, TimeoutError, OSError):
            return Response(None, {}, None)


def page_url(options: dict, skip: int) -> str:
    limit = int(options.get("limit", 100))
    base = f"{options['base_url'].rstrip('/')}/{options['entity']}"
    if options.get("paging", "skip") == "page":
        return f"{base}?page={skip // limit + 1}&limit={limit}"
    return f"{base}?skip={skip}&limit={limit}"


def fetch_page(transport, url: str, max_attempts: int, backoff: float, sleep=time.sleep) -> dict:
    """The parsed JSON body of one page, after up to max_attempts tries."""
    last = "no attempt made"
    for attempt in range(1, max_attempts + 1):
        resp = transport.get(url, attempt)
        error = None
        if resp.status == 200:
            try:
                return json.loads(resp.body)
            except (TypeError, ValueError):
                error = FetchError(f"unparseable body from {url}", retryable=True)
        elif resp.status is None:
            error = FetchError(f"no response from {url}", retryable=True)
        elif resp.status == 429 or resp.status >= 500:
            retry_after = resp.headers.get("Retry-After") if resp.status == 429 else None
            wait = float(retry_after) if retry_after and str(retry_after).isdigit() else None
            error = FetchError(f"HTTP {resp.status} from {url}", retryable=True, retry_after=wait)
        else:
            raise FetchError(f"HTTP {resp.status} from {url}", retryable=False)
        last = str(error)
        if attempt < max_attempts:
            sleep(error.retry_after if error.retry_after is not None else backoff * 2 ** (attempt - 1))
    raise FetchError(f"gave up after {max_attempts} attempts: {last}", retryable=False)


def page_records(body: dict, entity: str, records_key: str | None) -> list:
    key = records_key or entity
    value = body.get(key) if key in body else body.get("data")
    return value if isinstance(value, list) else []


class PageRange(InputPartition):
    def __init__(self, first_skip: int, pages: int):
        super().__init__((first_skip, pages))
        self.first_skip = first_skip
        self.pages = pages


class RestPagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)

    def _settings(self):
        o = self.options
        return int(o.get("limit", 100)), int(o.get("max_attempts", 5)), float(o.get("backoff_seconds", 2))

    def partitions(self):
        limit, attempts, backoff = self._settings()
        first = fetch_page(HttpTransport(self.options), page_url(self.options, 0), attempts, backoff)
        total = first.get("total") if isinstance(first, dict) else None
        pages = 1 if total is None else max(1, math.ceil(int(total) / limit))
        per = int(self.options.get("pages_per_partition", 10))
        return [PageRange(i * limit, min(per, pages - i)) for i in range(0, pages, per)]

    def read(self, partition: PageRange):
        limit, attempts, backoff = self._settings()
        transport = HttpTransport(self.options)
        entity = self.options["entity"]
        for p in range(partition.pages):
            skip = partition.first_skip + p * limit
            try:
                body = fetch_page(transport, page_url(self.options, skip), attempts, backoff)
            except FetchError as err:
                if self.options.get("on_error", "fail") == "skip":
                    yield (entity, skip, None, None, str(err))
                    continue
                raise
            records = page_records(body, entity, self.options.get("records_key")) if isinstance(body, dict) else []
            for i, rec in enumerate(records):
                yield (entity, skip, i, json.dumps(rec, ensure_ascii=False), None)


class RestPagesSource(DataSource):
    """`spark.read.format("rest_pages")`: one entity of a paginated REST API."""

    @classmethod
    def name(cls):
        return "rest_pages"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return RestPagesReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(RestPagesSource)


def read_entity(spark, base_url: str, entity: str, **options):
    """Read one entity through the registered data source."""
    register(spark)
    reader = spark.read.format("rest_pages").option("base_url", base_url).option("entity", entity)
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()
