"""Call an external geocoder for addresses that are missing from the gazetteer."""

import logging
import math
import posixpath
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.error import HTTPError

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tripmart.estimator.addresses import find_unknown_address_keys
from tripmart.schemas import GAZETTEER
from tripmart.sources.scratch import Scratch, checkpoint
from tripmart.sources.tables import ParquetTable

log = logging.getLogger(__name__)

CHUNK_SIZE = 100_000

# Outcomes of geocoding a key. Only ANSWERED is written to the gazetteer; DENIED aborts the run.
ANSWERED = "answered"
REFUSED = "refused"
UNAVAILABLE = "unavailable"
DENIED = "denied"
_OUTCOMES_SCHEMA = "address_key string, outcome string, response string"

# HTTP status codes: success, a rejected API key, rate limiting, and the start of the 5xx range.
_OK = 200
_BAD_CREDENTIALS = (401, 403)
_THROTTLED = 429
_SERVER_ERROR = 500

# Takes distinct rows of ``address_key`` and returns each with its ``outcome`` and ``response``.
Geocoder = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class GeocodingRun:
    """The success and failure counts of a geocoding run, and the outcome for each key."""

    answered: int
    failed: int
    outcomes: DataFrame | None = field(default=None, compare=False, repr=False)

    def unanswered(self) -> DataFrame:
        """Return the failed keys and their outcomes. The next run retries them."""
        return self.outcomes.where(col("outcome") != ANSWERED).drop("response")


def gazetteer_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the Parquet gazetteer at ``path``. Rows this module adds are flagged ``fetched``."""
    root, name = posixpath.split(str(path).rstrip("/"))
    schema = StructType(list(GAZETTEER)).add("fetched", "boolean")
    return ParquetTable(spark, root or ".", name, schema)


def make_http_fetcher(
    url_template: str, headers: dict | None = None, timeout: float = 10
) -> Callable[[str], str]:
    """Build a function that fetches ``url_template`` with a URL-encoded key as ``{address}``."""

    def fetch(key: str) -> str:
        url = url_template.replace("{address}", urllib.parse.quote(key, safe="+"))
        request = urllib.request.Request(url, headers=headers or {})
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.read().decode(errors="replace")

    return fetch


def make_retrying_geocoder(
    fetch: Callable[[str], str],
    connections: int = 8,
    max_attempts: int = 4,
    backoff_seconds: float = 1,
) -> Geocoder:
    """Build a geocoder that calls ``fetch`` per key, with at most ``connections`` calls in flight.

    Connection errors, truncated responses, rate limiting and server errors are retried with
    exponential backoff. Other HTTP errors are not retried. A task stops sending requests once its
    credentials are rejected.
    """

    def fetch_with_retry(key: str) -> tuple[str, str | None]:
        for attempt in range(max_attempts):
            time.sleep(backoff_seconds * 2 ** (attempt - 1) if attempt else 0)
            try:
                return ANSWERED, fetch(key)
            except HTTPError as error:
                if error.code != _THROTTLED and error.code < _SERVER_ERROR:
                    return DENIED if error.code in _BAD_CREDENTIALS else REFUSED, None
            except (OSError, HTTPException):
                continue
        return UNAVAILABLE, None

    def geocode_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        outcome = None
        for batch in batches:
            rows = []
            for key in batch["address_key"]:
                outcome, response = (
                    (DENIED, None) if outcome == DENIED else fetch_with_retry(key)
                )
                rows.append((key, outcome, response))
            yield pd.DataFrame(rows, columns=["address_key", "outcome", "response"])

    return lambda keys: keys.repartition(connections, "address_key").mapInPandas(
        geocode_partition, _OUTCOMES_SCHEMA
    )


def make_replay_geocoder(response_log: DataFrame) -> Geocoder:
    """Build an offline geocoder that replays recorded responses.

    Each key gets its first response, in ``reply_id`` order, that is not a transient failure.
    """
    status = col("http_status")
    final_responses = (
        response_log.where((status != _THROTTLED) & (status < _SERVER_ERROR))
        .groupBy("address_key")
        .agg(min_by(struct(status, "response"), "reply_id").alias("reply"))
        .select("address_key", "reply.*")
    )
    outcome = (
        when(status == _OK, ANSWERED)
        .when(status.isNull(), UNAVAILABLE)
        .otherwise(REFUSED)
    )
    columns = "address_key", outcome.alias("outcome"), "response"
    return lambda keys: keys.join(final_responses, "address_key", "left").select(
        *columns
    )


def geocode_new_addresses(
    requests: DataFrame,
    gazetteer: ParquetTable,
    geocoder: Geocoder,
    chunk_size: int | None = CHUNK_SIZE,
) -> GeocodingRun:
    """Geocode each distinct requested address missing from the gazetteer and append the responses.

    Responses are written after each chunk of about ``chunk_size`` addresses, or all at once if it
    is ``None``. Pending keys are derived from the gazetteer, so rerunning the job resumes it and
    retries failed addresses. Rejected credentials raise ``PermissionError`` after the responses
    received so far have been written.
    """
    spark = requests.sparkSession
    pending = checkpoint(find_unknown_address_keys(requests, gazetteer.read()))
    total, answered = pending.count(), 0
    last_id = gazetteer.read().agg(F.max("answer_id")).first()[0] or 0
    outcomes = ParquetTable(
        spark, Scratch(spark, "geocoding").path, "outcomes", _OUTCOMES_SCHEMA
    )
    is_answered = col("outcome") == ANSWERED
    gazetteer_columns = {"address": col("address_key"), "fetched": lit(True)}

    for keys in _split_into_chunks(
        pending, math.ceil(total / (chunk_size or total or 1))
    ):
        # Checkpoint the results so that later actions do not call the geocoder again.
        new_id = monotonically_increasing_id() + last_id + 1
        results = checkpoint(geocoder(keys).withColumn("answer_id", new_id))
        gazetteer.append(results.where(is_answered).withColumns(gazetteer_columns))
        outcomes.append(results)
        count, last_id, denied = results.agg(
            count_if(is_answered), F.max("answer_id"), bool_or(col("outcome") == DENIED)
        ).first()
        answered += count
        if denied:
            raise PermissionError(
                f"the geocoder rejected the credentials after {answered} answers"
            )

    if answered < total:
        log.warning(
            "%d addresses got no answer and are left for the next run", total - answered
        )
    return GeocodingRun(answered, total - answered, outcomes.read())


def _split_into_chunks(keys: DataFrame, num_chunks: int) -> Iterator[DataFrame]:
    """Hash-partition the keys into a scratch table once, so each chunk reads only its partition."""
    if num_chunks < 2:
        yield from [keys] * num_chunks
        return
    with Scratch(keys.sparkSession, "geocoding") as scratch:
        staging = ParquetTable(
            keys.sparkSession, scratch.path, "work", keys.schema, "chunk int"
        )
        chunk_id = pmod(xxhash64("address_key"), lit(num_chunks))
        staging.append(keys.withColumn("chunk", chunk_id).hint("rebalance", "chunk"))
        for partition in sorted(staging.partitions()):
            yield staging.read([partition]).drop("chunk")
