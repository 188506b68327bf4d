"""Expressions over the rate provider's JSON response bodies.

A body is parsed once with :data:`PAYLOAD_PARSE` (unknown keys such as
provider notes are ignored; a body that is not a JSON object lands in the
corrupt-record field). ``mid`` is read as text so that JSON numbers and
numeric strings are both accepted and anything else becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlens.schemas import PAYLOAD

CORRUPT = "_corrupt"
PAYLOAD_PARSE = T.StructType(PAYLOAD.fields + [T.StructField(CORRUPT, T.StringType())])
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}

NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Provider timestamps: ISO date and time to the second, ending in Z.
PROVIDER_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def parse_body(text: Column) -> Column:
    """The parsed body, or null unless the text is exactly one JSON value.

    The JSON reader alone would ignore what follows the first value. A text
    that ends the array it is put into early does not fit into an object.
    """
    values = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    after = F.get_json_object(F.concat(F.lit('{"body":'), text, F.lit(',"end":1}')), "$.end")
    return F.when((values == 1) & (after == "1"), F.from_json(text, PAYLOAD_PARSE, _PARSE_OPTIONS))


def parse_bodies(texts: Column) -> Column:
    """Parse every body of an array of response bodies."""
    return F.transform(texts, lambda t: parse_body(t))


def is_malformed(body: Column) -> Column:
    return body.isNull() | body[CORRUPT].isNotNull()


def numeric(text: Column) -> Column:
    """A JSON number or numeric text as a double, else null.

    A cast alone would also take forms such as ``12.5f``, ``NaN`` or ``Infinity``.
    """
    return F.when(F.trim(text).rlike(NUMBER_PATTERN), text.try_cast("double"))


def inverse_rate(parsed_inverse: Column, currency: Column) -> Column:
    """The provider's own rate back to the base currency.

    Of the valid inverse bodies whose ``from`` equals ``currency``, the first
    one's first quote ``mid``; null when there is none or it is not numeric.
    """
    first_body = F.get(F.filter(parsed_inverse, lambda b: b["from"] == currency), 0)
    return numeric(F.get(first_body["to"], 0)["mid"])


def provider_timestamp_ok(body: Column) -> Column:
    ts = body["timestamp"]
    return F.coalesce(
        ts.rlike(PROVIDER_TIMESTAMP_PATTERN)
        & F.try_to_timestamp(ts, F.lit("yyyy-MM-dd'T'HH:mm:ssX")).isNotNull(),
        F.lit(False),
    )


def currency_list_string(codes: Column) -> Column:
    """The codes of an array joined with a comma and a space, e.g. 'KES, UGX'."""
    return F.array_join(codes, ", ")
