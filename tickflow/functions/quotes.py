"""Column expressions that decode quote payloads.

A payload is UTF-8 JSON such as::

    {"time": {"updated": "Mar 4, 2025 00:58:00 UTC", ...}, "asset": "QZR",
     "bpi": {"USD": {"rate_float": 3.1588, ...}, "EUR": {...}}}

It gives a USD tick when it is a JSON object whose ``asset`` is a non-blank
string, whose ``time.updated`` follows the feed's time format exactly and
whose ``bpi.USD.rate_float`` is a JSON number.  Values are read through
Spark's variant type so that a JSON string is never mistaken for a number
(``"3.1"``) and a number never for a string (``"asset": 5``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January first: the feed's month names.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# The feed's time format 'Mon D, YYYY HH:MM:SS Z': month in any case, day of one
# or two digits, two-digit clock fields, zone exactly UTC or GMT, nothing around it.
QUOTE_TIME_PATTERN = (
    r"\A(?i:(" + "|".join(MONTHS) + r")) ([0-9]{1,2}), ([0-9]{4}) "
    r"([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9]) (?:UTC|GMT)\z"
)

# Scalar types a JSON number takes inside a variant.
_NUMBER_TYPES = r"\A(?:TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))\z"

# Reasons a record gives no USD tick, in the order they are tested.
REASONS = ["not_json", "no_asset", "bad_time", "no_rate"]


def month_number(name: Column) -> Column:
    """Month number 1..12 of an English three-letter month abbreviation (any case)."""
    lookup = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    return lookup[F.lower(name)]


def payload_text(data: Column) -> Column:
    """Binary payload as text, without the single trailing newline."""
    text = F.make_valid_utf8(data.cast("string"))
    return F.when(text.endswith("\n"), F.left(text, F.length(text) - 1)).otherwise(text)


def marked_json(text: Column) -> Column:
    """The text parsed as the first of two array elements, the second being its own hash.

    The parser stops after the first value and ignores what follows.  Anything that ends
    the value early or follows it moves the hash from its place, which ``marked_value`` checks.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def marked_value(marked: Column, text: Column) -> Column:
    """The value of ``marked_json``; null when the text is not valid JSON, or more than one value."""
    return F.when(F.try_variant_get(marked, "$[1]", "bigint") == F.xxhash64(text), F.try_variant_get(marked, "$[0]", "variant"))


def parse_json(text: Column) -> Column:
    """JSON text as a variant; null when the text is not valid JSON, or more than one value.

    This parses the text twice.  Jobs over many records keep ``marked_json`` in a column of its own.
    """
    return marked_value(marked_json(text), text)


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when the text is valid JSON whose top-level value is an object."""
    return parsed.isNotNull() & F.ltrim(text, F.lit(" \t\r\n")).startswith("{")


def _field(parsed: Column, path: str) -> Column:
    return F.try_variant_get(parsed, path, "variant")


def json_string(parsed: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(_field(parsed, path)) == "STRING", F.try_variant_get(parsed, path, "string"))


def is_json_number(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).rlike(_NUMBER_TYPES), F.lit(False))


def json_number(parsed: Column, path: str) -> Column:
    """The value at ``path`` as a double when it is a JSON number, else null."""
    return F.when(is_json_number(_field(parsed, path)), F.try_variant_get(parsed, path, "double"))


def clean_asset(asset_text: Column) -> Column:
    """Asset code: white space trimmed, upper-cased; null when blank."""
    code = F.upper(F.regexp_replace(asset_text, r"(?U)\A\s+|\s+\z", ""))
    return F.when(code != "", code)


def parse_quote_time(text: Column) -> Column:
    """UTC instant of a feed time such as 'Feb 4, 2017 00:40:00 UTC'.

    Null unless the text matches the format exactly and names a real date.
    """
    # A text that matches is only split, as matching it again for each part costs far more.
    parts = F.split(F.when(text.rlike(QUOTE_TIME_PATTERN), text), "[ ,:]+")
    return F.try_make_timestamp(
        parts[2].cast("int"),
        month_number(parts[0]),
        parts[1].cast("int"),
        parts[3].cast("int"),
        parts[4].cast("int"),
        parts[5].cast("decimal(8,6)"),
        F.lit("UTC"),
    )


def reject_reason(is_object: Column, asset: Column, ts: Column, rate: Column) -> Column:
    """First reason a decoded record gives no USD tick; null when it gives one."""
    return (
        F.when(~is_object, F.lit("not_json"))
        .when(asset.isNull(), F.lit("no_asset"))
        .when(ts.isNull(), F.lit("bad_time"))
        .when(rate.isNull(), F.lit("no_rate"))
    )


def format_quote_time(ts: Column) -> Column:
    """Feed time text of a UTC instant, e.g. 'Feb 4, 2017 00:40:00 UTC'."""
    return F.concat(F.date_format(ts, "MMM d, yyyy HH:mm:ss"), F.lit(" UTC"))


def encode_quote(asset: Column, ts: Column, rate: Column, currency: str = "USD") -> Column:
    """A quote payload as the feed sends it: UTF-8 JSON bytes plus a newline.

    Carries the fields the decoder reads: ``time.updated``, ``asset`` and
    ``bpi.<currency>.rate_float``.
    """
    body = F.struct(
        F.struct(format_quote_time(ts).alias("updated")).alias("time"),
        asset.alias("asset"),
        F.create_map(F.lit(currency), F.struct(rate.alias("rate_float"))).alias("bpi"),
    )
    return F.encode(F.concat(F.to_json(body), F.lit("\n")), "UTF-8")
