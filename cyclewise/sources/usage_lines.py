"""Validation of raw usage lines, such as re-delivered monthly files.

Each non-blank line is parsed once into a VARIANT with ``try_parse_json`` and
then checked in order; the first failing check names the reason:

1. ``bad_json``    - after trimming, the line is not one JSON object;
2. ``missing_key`` - one of the usage keys is absent (a JSON null is present);
3. ``bad_type``    - an integer key holds a non-number or a fractional number,
   or ``unplug_hourTime`` is neither null nor an object whose ``$date`` is text or null.

Accepted lines normalise to the trips columns; ``_id`` may be a text or an
object ``{"$oid": text}``, integer-valued numbers such as ``512.0`` become
integers and a numeric ``zip_code`` becomes its digits. All checks are
column expressions, so validation is one narrow map stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewise.functions import timeparts as tp
from cyclewise.schemas import INTEGER_KEYS, REQUIRED_KEYS, TRIP_COLUMNS
from cyclewise.sources.trips import usage_period

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Every character with Unicode's White_Space property.
_WHITESPACE = " \t\r\n\f\u000b\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_LINE_END = "cyclewise:end-of-line"


def _field(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f'$["{key}"]', "variant")


def _text(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def _value(key: str) -> str:
    return f"v_{key}"


def _type(key: str) -> str:
    return f"t_{key}"


def _only_value(body: Column) -> Column:
    """The JSON value that makes up all of ``body``, or NULL.

    Parsing stops after the first value, so the text becomes the first element of
    an array whose second one can only be read if nothing else stands between.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f', "{_LINE_END}"]')))
    whole = (F.try_variant_get(pair, "$[1]", "string") == _LINE_END) & ~body.contains(_LINE_END)
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def parse_usage_lines(lines: DataFrame) -> DataFrame:
    """Classify every non-blank line; keeps the parsed VARIANT as ``doc``.

    Each key's value and type are extracted once into columns of their own
    (``v_<key>``, ``t_<key>``), so the checks and the normalisation read
    them instead of walking the document again for every test.

    Output: ``source_file, line_no, status, reason, ride_id, line, doc`` and
    the per-key value columns.
    """
    body = F.btrim(F.col("line"), F.lit(_WHITESPACE))
    parsed = lines.filter(F.length(body) > 0).select("source_file", "line_no", "line", _only_value(body).alias("doc"))
    values = parsed.select(
        "*",
        F.schema_of_variant("doc").alias("t_doc"),
        *[_field(F.col("doc"), k).alias(_value(k)) for k in REQUIRED_KEYS],
        F.try_variant_get(F.col("doc"), '$["unplug_hourTime"]["$date"]', "variant").alias("v_date"),
    )
    typed = values.select(
        "*",
        *[F.schema_of_variant(_value(k)).alias(_type(k)) for k in REQUIRED_KEYS],
        F.schema_of_variant("v_date").alias("t_date"),
        *[F.try_variant_get(F.col(_value(k)), "$", "double").alias(f"d_{k}") for k in INTEGER_KEYS],
    )
    is_object = F.coalesce(F.col("t_doc").startswith("OBJECT"), F.lit(False))
    missing = F.lit(False)
    for key in REQUIRED_KEYS:
        missing = missing | F.col(_value(key)).isNull()
    bad_int = F.lit(False)
    for key in INTEGER_KEYS:
        t, d = F.col(_type(key)), F.col(f"d_{key}")
        numeric = t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
        integral = t.isin("VOID", *_INTEGER_TYPES) | (numeric & (d == F.floor(d)) & ~F.isnan(d))
        bad_int = bad_int | ~F.coalesce(integral, F.lit(False))
    when_type = F.col(_type("unplug_hourTime"))
    good_time = (when_type == "VOID") | (
        when_type.startswith("OBJECT") & F.coalesce(F.col("t_date").isin("STRING", "VOID"), F.lit(False))
    )
    reason = (
        F.when(~is_object, F.lit("bad_json"))
        .when(missing, F.lit("missing_key"))
        .when(bad_int | ~F.coalesce(good_time, F.lit(False)), F.lit("bad_type"))
    )
    raw_id = F.col(_value("_id"))
    ride_id = F.when(
        F.col(_type("_id")).startswith("OBJECT"), F.try_variant_get(raw_id, '$["$oid"]', "string")
    ).otherwise(_text(raw_id))
    # The outcome comes out of a one-row generator (inline of a one-element
    # array): a later filter on it cannot be pushed below a generator's
    # outputs, so the checks run once per line instead of being copied into
    # the filter expression.
    outcome = F.struct(
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        F.when(is_object, ride_id).alias("ride_id"),
    )
    kept = ["source_file", "line_no", "line", "doc", *[_value(k) for k in REQUIRED_KEYS], "v_date"]
    checked = typed.select(*kept, F.inline(F.array(outcome)))
    return checked.select(
        "source_file", "line_no", "status", "reason", "ride_id", "line", "doc", *kept[4:]
    )


def validation_report(parsed: DataFrame) -> DataFrame:
    """The per-line outcome: ``source_file, line_no, status, reason, ride_id``."""
    return parsed.select("source_file", "line_no", "status", "reason", "ride_id")


def accepted_trips(parsed: DataFrame, keep_line_key: bool = False) -> DataFrame:
    """Accepted lines as normalised trips; optionally with ``source_file, line_no``."""
    d = F.try_variant_get(F.col("v_date"), "$", "string")

    def as_int(key: str, kind: str = "int") -> Column:
        return F.try_variant_get(F.col(_value(key)), "$", kind)

    ok = parsed.filter(F.col("status") == "ok")
    cols = [
        F.col("ride_id"),
        _text(F.col(_value("user_day_code"))).alias("user_day_code"),
        as_int("idplug_base").alias("idplug_base"),
        as_int("user_type").alias("user_type"),
        as_int("idunplug_base").alias("idunplug_base"),
        as_int("travel_time", "bigint").alias("travel_time"),
        as_int("idunplug_station").alias("start_station"),
        as_int("idplug_station").alias("end_station"),
        as_int("ageRange").alias("age"),
        tp.year_of(d).alias("year"),
        tp.month_of(d).alias("month"),
        tp.day_of(d).alias("day"),
        tp.clock_of(d).alias("hour"),
        _text(F.col(_value("zip_code"))).alias("zip_code"),
        usage_period(F.col("source_file")).alias("source_period"),
    ]
    out = ok.select(*cols, "source_file", "line_no")
    return out if keep_line_key else out.select(TRIP_COLUMNS)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their reason and original text."""
    return parsed.filter(F.col("status") == "rejected").select(
        "source_file", "line_no", "reason", "line"
    )
