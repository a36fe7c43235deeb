"""Send a DataFrame of API requests from the executors, using a caller-supplied client."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator, Mapping
from itertools import islice
from time import time_ns
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

FetchFn = Callable[[Mapping[str, Any]], str | None]
FetcherFactory = Callable[[], FetchFn]

# A response with any of these top-level keys is an error, even if it also contains data.
ERROR_KEYS = ("errorDetailType", "code")

_RESPONSES_PER_BATCH = 512
_PER_CALL_COLUMNS = ("url", "page_token", "fetched_at", "body", "client_error")


def fetch_pages(
    requests: DataFrame,
    create_fetcher: FetcherFactory,
    connections: int | None = None,
    client_only_columns: Collection[str] = (),
    *,
    is_dealt: bool = False,
) -> DataFrame:
    """Return one row per call: request columns, ``fetched_at`` (UTC), ``body``, ``client_error``.

    ``requests`` must have ``url``, ``page_token`` and ``is_paged``. Each task calls
    ``create_fetcher()`` once to get a function that takes a request mapping and returns the
    response text. That fetcher is responsible for authentication, retries and rate limiting.
    ``connections`` caps the number of tasks, and therefore of concurrent calls.
    ``client_only_columns`` are passed to the fetcher but excluded from the result. Set
    ``is_dealt`` to skip the shuffle when requests are already evenly partitioned.

    Pagination follows ``metadata.nextPageToken`` until the token is missing or repeats. If a call
    raises, the exception's class name is recorded and only that request stops. Every action on
    the result calls the API again, so write it once and read it back.
    """
    schema = (
        StructType(list(requests.drop("is_paged", *client_only_columns).schema))
        .add("fetched_at", "timestamp_ntz")
        .add("body", "string")
        .add("client_error", "string")
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    passthrough_columns = [
        name for name in schema.names if name not in _PER_CALL_COLUMNS
    ]

    # Nested functions are serialized with the task, so executors don't need this package installed.
    def parse_next_token(body: str | None) -> str | None:
        try:
            page = json.loads(body)
            token = page["metadata"]["nextPageToken"]
        except (ValueError, TypeError, KeyError):
            return None
        is_data_page = "elements" in page and not any(key in page for key in ERROR_KEYS)
        if not is_data_page or token in (None, "") or isinstance(token, (dict, list)):
            return None
        return token if isinstance(token, str) else json.dumps(token)

    def paginate(fetch: FetchFn, request: dict) -> Iterator[tuple]:
        token, seen_tokens = request["page_token"], {None}
        while True:
            url = request["url"]
            body = None
            client_error = None
            if token is not None:
                url += f"{'&' if '?' in url else '?'}pageToken={quote(token, safe='')}"
            try:
                body = fetch(dict(request, url=url, page_token=token))
            except Exception as error:
                client_error = type(error).__name__
            yield url, token, time_ns() // 1000, body, client_error
            seen_tokens.add(token)
            token = parse_next_token(body) if body and request["is_paged"] else None
            if token in seen_tokens:
                return

    def to_list(column: pa.Array) -> list:
        """Convert an Arrow array to a list, using the much faster NumPy path where equivalent."""
        if column.type in (pa.string(), pa.date32(), pa.bool_()):
            return column.to_numpy(zero_copy_only=False).tolist()
        non_nulls = iter(column.drop_null().to_pylist())
        return [
            next(non_nulls) if is_valid else None
            for is_valid in to_list(column.is_valid())
        ]

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fetch = None
        for batch in batches:
            fetch, names = fetch or create_fetcher(), batch.schema.names
            rows = enumerate(zip(*map(to_list, batch.columns)))
            responses = (
                (i, *page)
                for i, row in rows
                for page in paginate(fetch, dict(zip(names, row)))
            )
            while chunk := list(islice(responses, _RESPONSES_PER_BATCH)):
                row_indices, *response_columns = zip(*chunk)
                request_batch = batch.select(passthrough_columns).take(
                    pa.array(row_indices)
                )
                columns = dict(
                    zip(
                        [*passthrough_columns, *_PER_CALL_COLUMNS],
                        [*request_batch.columns, *response_columns],
                    )
                )
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    num_tasks = connections or requests.sparkSession.sparkContext.defaultParallelism
    partitioned = (
        requests.coalesce(num_tasks)
        if is_dealt
        else requests.repartition(num_tasks, *requests.columns)
    )
    return partitioned.mapInArrow(fetch_partition, schema)
