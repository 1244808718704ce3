"""Parse JSON responses from a geocoder."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    md5,
    when,
)

_CANDIDATE_SCHEMA = "struct<longitude: double, latitude: double>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}


def parse_response(response: Column, candidate_type: str = _CANDIDATE_SCHEMA) -> Column:
    """Parse a response for ``first_candidate``. Store the result in a separate column.

    Spark's parser ignores trailing text and returns partial results for truncated JSON. To detect
    both, the response is wrapped in an array between two sentinels, which only parse in the
    expected positions if the response is exactly one complete value. The sentinel is the
    response's own hash, so the response cannot contain it.
    """
    item_schema = f"struct<addresses: array<{candidate_type}>, seal: string>"
    sentinel = concat(lit('{"seal":"'), md5(response), lit('"}'))
    items = concat(sentinel, lit(","), response, lit(","), sentinel)
    wrapped = concat(lit('{"items":['), items, lit("]}"))
    return from_json(
        wrapped, f"items array<{item_schema}>, faulty string", _STRICT_JSON_OPTIONS
    )


def first_candidate(response: Column, parsed: Column) -> Column:
    """Return the first candidate's ``longitude`` and ``latitude``, each null if not numeric.

    The struct itself is null if the response is invalid JSON or has no candidates. The few
    responses that do not match the schema are reparsed with candidates as strings, so that a
    malformed later candidate does not invalidate the first.
    """
    candidate_json = _first_candidate_if_valid(
        response, parse_response(response, "string")
    )
    # Parsed as a string, a JSON object is indistinguishable from a string that encodes one.
    is_object = get_json_object(response, "$.addresses[0].latitude").isNotNull()
    is_object |= get_json_object(response, "$.addresses[0].longitude").isNotNull()
    return when(
        parsed["faulty"].isNull(), _first_candidate_if_valid(response, parsed)
    ).when(
        is_object, from_json(candidate_json, _CANDIDATE_SCHEMA, _STRICT_JSON_OPTIONS)
    )


def _first_candidate_if_valid(response: Column, parsed: Column) -> Column:
    prefix, payload, suffix = (get(parsed["items"], index) for index in range(3))
    sentinels_match = (prefix["seal"] == suffix["seal"]) & (
        suffix["seal"] == md5(response)
    )
    return when(
        parsed["faulty"].isNull() & sentinels_match, get(payload["addresses"], 0)
    )
