"""Transports that fetch the report service's responses for a request manifest."""

import logging
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stationflow.schema import REQUEST_KEY

logger = logging.getLogger(__name__)

_SUCCESS_STATUS_CODES = range(200, 300)

_FAILURE_TYPE = pa.struct(
    [("status_code", pa.int32()), ("body", pa.string()), ("cause", pa.string())]
)
_DOWNLOADS_SCHEMA = pa.schema(
    [
        ("run_id", pa.int64()),
        ("station_id", pa.int64()),
        ("attempts", pa.int32()),
        ("status_code", pa.int32()),
        ("saved", pa.bool_()),
        ("file_name", pa.string()),
        ("body", pa.string()),
        ("failures", pa.map_(pa.int32(), _FAILURE_TYPE)),
    ]
)


class Transport(Protocol):
    """Attempts each request up to ``max_attempts`` times, stopping at the first 2xx response."""

    def fetch(self, manifest: DataFrame) -> DataFrame:
        """Return one row per request with ``attempts``, the last ``status_code`` and a ``saved`` flag.

        ``file_name`` and ``body`` are set only when ``saved`` is true. Failed requests are returned as rows, so they
        never abort the others. ``failures`` maps each failed attempt number to the response's ``status_code`` and
        ``body``, or to the ``cause`` if no response was received.
        """


def http_get(url: str, timeout_seconds: float) -> tuple[int, str]:
    """Send a GET request and return the status code and response text.

    TLS certificates are verified, and an unknown charset falls back to UTF-8.
    """
    try:
        response = urllib.request.urlopen(url, timeout=timeout_seconds)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        content = response.read()
    try:
        return response.status, content.decode(
            response.headers.get_content_charset("utf-8"), "replace"
        )
    except (LookupError, UnicodeError):
        return response.status, content.decode("utf-8", "replace")


@dataclass(frozen=True)
class HttpTransport:
    """Sends requests from the executors, with at most ``connections`` in flight across the cluster.

    Every action on the result resends the requests, so write it to storage before using it.
    """

    url: str
    connections: int = 8
    timeout_seconds: float = 300
    get: Callable[[str, float], tuple[int, str | None]] = http_get
    sleep: Callable[[float], None] = time.sleep

    def fetch(self, manifest: DataFrame) -> DataFrame:
        requests = manifest.select(
            *REQUEST_KEY, "parameters", "max_attempts", "sleep_seconds", "file_name"
        )
        partitioned_requests = requests.repartition(self.connections, *REQUEST_KEY)
        return partitioned_requests.mapInArrow(
            self._serve, from_arrow_schema(_DOWNLOADS_SCHEMA)
        )

    def _serve(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Yield one response per batch so a task never holds more than one body in memory.
        for batch in batches:
            for request in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [request | self._download(request)], _DOWNLOADS_SCHEMA
                )

    def _download(self, request: Mapping) -> dict:
        url = f"{self.url}{'&' if '?' in self.url else '?'}{urllib.parse.urlencode(request['parameters'])}"
        attempt, status, failures = 0, None, []
        for attempt in range(1, request["max_attempts"] + 1):
            if attempt > 1:
                self.sleep(max(request["sleep_seconds"], 0))
            try:
                (status, body), cause = self.get(url, self.timeout_seconds), None
            except Exception as exc:
                logger.warning(
                    "Try %d for station %d got no answer: %r",
                    attempt,
                    request["station_id"],
                    exc,
                )
                status, body, cause = None, None, f"{type(exc).__name__}: {exc}"
            if status in _SUCCESS_STATUS_CODES:
                break
            failures.append(
                (attempt, {"status_code": status, "body": body, "cause": cause})
            )
        outcome = (
            {"saved": True, "body": body or ""}
            if status in _SUCCESS_STATUS_CODES
            else {"saved": False, "file_name": None}
        )
        return {
            "attempts": attempt,
            "status_code": status,
            "failures": failures,
            **outcome,
        }


@dataclass(frozen=True)
class ReplayTransport:
    """Replays recorded responses keyed by ``(run_id, station_id, attempt)``.

    An attempt with no recorded response counts as failed. There is no delay between retries.
    """

    replies: DataFrame

    def fetch(self, manifest: DataFrame) -> DataFrame:
        requests = manifest.select(*REQUEST_KEY, "max_attempts", "file_name").alias(
            "request"
        )
        is_success = f"status_code BETWEEN {_SUCCESS_STATUS_CODES[0]} AND {_SUCCESS_STATUS_CODES[-1]}"
        join_condition = F.expr(
            "request.run_id = reply.run_id AND request.station_id = reply.station_id "
            "AND attempt BETWEEN 1 AND max_attempts"
        )
        # A request ends at its first success or its last allowed attempt, whichever comes first.
        is_terminal = f"{is_success} OR attempt = max_attempts"
        failure_entry = (
            "struct(attempt, struct(status_code, body, string(NULL) AS cause))"
        )
        outcomes = (
            requests.join(
                self.replies.alias("reply").hint("merge"), join_condition, "left"
            )
            .groupBy(
                "request.run_id", "request.station_id", "max_attempts", "file_name"
            )
            .agg(
                F.expr(
                    f"min_by(struct(attempt, status_code, body), attempt) FILTER (WHERE {is_terminal}) AS last_try"
                ),
                F.expr(
                    f"collect_set({failure_entry}) FILTER (WHERE NOT {is_success}) AS refusals"
                ),
            )
            .select("*", "last_try.*")
            .withColumn("saved", F.expr(f"coalesce({is_success}, false)"))
        )
        return outcomes.selectExpr(
            *REQUEST_KEY,
            "IF(saved, attempt, greatest(max_attempts, 0)) AS attempts",
            "status_code",
            "saved",
            "IF(saved, file_name, NULL) AS file_name",
            "IF(saved, coalesce(body, ''), NULL) AS body",
            "map_from_entries(filter(refusals, one -> NOT saved OR one.attempt < last_try.attempt)) AS failures",
        )
