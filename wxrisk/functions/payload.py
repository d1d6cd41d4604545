"""Parsing and validation of forecast response bodies, as Spark SQL expressions.

A successful body looks like::

    {"localita": {"localita": NAME, "id": ID, "altitudine": ALT, "lat": LAT,
                  "lon": LON,
                  "previsione_giorno": [{"data": "YYYY-MM-DD",
                                         "tempo_medio": {"t_min": N, "t_max": N,
                                                         "raffica": N,
                                                         "descrizione_uv": {"en": LABEL}}},
                                        ...]}}

The body is parsed once with ``from_json``, its ``localita`` member into a
VARIANT. The variant keeps the exact JSON type of every value,
so the checks below can tell a quoted number or a boolean from a number and
a JSON null from an absent key, which a typed struct cannot. Bare ``NaN`` is
accepted as a number; single-quoted JSON is rejected.

Everything here is a built-in expression evaluated in the JVM, written as
SQL text so that building a query costs a few calls rather than thousands;
there is no Python in the parse path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

BROKEN = "_broken_text"
MEMBERS = "_members_of_text"
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": BROKEN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}

# Reject reasons, in the order in which they are tested.
REASONS = [
    "transport_error",
    "http_status",
    "malformed",
    "missing_city",
    "no_forecast_day",
    "missing_metric",
]

# Numbers in JSON become variants of type BIGINT, DOUBLE or DECIMAL(...) only.
_NUMBER_SQL = "({t} = 'BIGINT' OR startswith({t}, 'D'))"
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\\.[0-9]+)?$"


def _sql_wrong_container(path: str, found: str) -> str:
    """Present at ``path`` of ``_loc`` and not JSON null, but not the object or array
    that the condition ``found`` looks for; NULL if absent."""
    return f"(NOT ({found}) AND schema_of_variant(variant_get(_loc, '{path}', 'variant')) <> 'VOID')"


def _sql_wrong(t: str, ok: str) -> str:
    """Present, not JSON null, and not of the expected type; NULL if absent."""
    return f"({t} <> 'VOID' AND NOT {ok})"


def _sql_decimal(member: str) -> str:
    """A number of ``_loc``, plain or quoted, as a double. Only numbers with an exponent
    and NaN differ from their quoted form, so only they need their type looked up."""
    s, t = f"_position.{member}", f"schema_of_variant(variant_get(_loc, '$.{member}', 'variant'))"
    return f"CASE WHEN {s} RLIKE '{_DECIMAL_TEXT}' OR startswith({t}, 'D') THEN CAST({s} AS DOUBLE) END"


def _sql_plain(number: str) -> str:
    """The text of a double without an exponent, as in 1.5E-9 or 1000.0."""
    digits, exponent = f"regexp_replace(split_part({number}, 'E', 1), '[.]0$|[-.]', '')", f"int(split_part({number}, 'E', 2))"
    return (f"CASE WHEN NOT contains({number}, 'E') THEN regexp_replace({number}, '[.]0$', '') "
            f"ELSE concat(if(startswith({number}, '-'), '-', ''), "
            f"CASE WHEN {exponent} < 0 THEN concat('0.', repeat('0', -{exponent} - 1), {digits}) "
            f"WHEN length({digits}) <= {exponent} + 1 THEN rpad({digits}, {exponent} + 1, '0') "
            f"ELSE concat(left({digits}, {exponent} + 1), '.', substring({digits}, {exponent} + 2)) END) END")


_OPTIONS_SQL = "map(" + ", ".join(f"'{k}', '{v}'" for k, v in JSON_OPTIONS.items()) + ")"


def sql_read(text: str, value: str) -> str:
    """SQL that reads ``text`` as the first member of an object of our own, whose
    second and last is named by the text's hash. Whatever follows the value in
    ``text`` breaks that object, adds a member or hides the last one."""
    whole = f"""concat('{{"{MEMBERS}":{{"text":', {text}, ',"', xxhash64({text}), '":{{}}}}}}')"""
    return f"from_json({whole}, 'struct<{MEMBERS}: map<string, {value}>, {BROKEN}: string>', {_OPTIONS_SQL})"


def sql_value(read: str) -> str:
    return f"get(map_values({read}.{MEMBERS}), 0)"


def sql_is_whole(read: str, text: str) -> str:
    """SQL: ``text`` held one JSON value of the type asked for and nothing else."""
    return (f"coalesce({read}.{BROKEN} IS NULL AND size({read}.{MEMBERS}) = 2 AND {sql_value(read)} IS NOT NULL "
            f"AND get(map_keys({read}.{MEMBERS}), 1) = string(xxhash64({text})), false)")


def accept_repeated_keys(df: DataFrame) -> None:
    """JSON lets an object repeat a key. Have the session take the last one's
    value, where it would fail the whole text."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def names_infinity(text: str) -> str:
    """SQL: an infinite number, which the parser takes but JSON lacks, stands outside of all strings."""
    strings = r"""r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'"""
    return (f"CASE WHEN contains({text}, 'INF') OR contains({text}, 'Infinity') "
            f"THEN regexp_replace({text}, {strings}, '') RLIKE 'INF|Infinity' ELSE false END")


_DAY = "$.previsione_giorno[0]"
_METRICS = "struct<t_min: variant, t_max: variant, raffica: variant, descrizione_uv: struct<en: variant>>"
_STAGES = [
    ["body", f"{sql_read('body', 'struct<localita: variant>')} AS _p", f"{names_infinity('body')} AS _infinite"],
    ["body", f"{sql_is_whole('_p', 'body')} AND NOT _infinite AS _parsed", f"{sql_value('_p')}.localita AS _loc"],
    # Each walk along a path costs time, so what lies together is taken together. A cast
    # to a struct succeeds exactly for an object. List elements of another type become
    # null, so that the list of booleans has the length of any list without its content.
    ["*",
     "try_variant_get(_loc, '$', 'struct<localita: variant, previsione_giorno: array<boolean>>') AS _place",
     f"try_variant_get(_loc, '{_DAY}.tempo_medio', '{_METRICS}') AS _tm",
     "try_variant_get(_loc, '$.previsione_giorno', 'array<variant>') AS _days",
     f"variant_get(_loc, '{_DAY}.data', 'variant') AS _date_v",
     "variant_get(_loc, '$.id', 'variant') AS _id_v",
     "try_variant_get(_loc, '$', 'struct<altitudine: string, lat: string, lon: string>') AS _position"],
    ["*",
     "CASE WHEN _place.previsione_giorno IS NOT NULL THEN size(_place.previsione_giorno) END AS _n_days",
     "_place.localita AS _city_v",
     "_tm.t_min AS _tmin_v",
     "_tm.t_max AS _tmax_v",
     "_tm.raffica AS _gust_v",
     "_tm.descrizione_uv.en AS _en_v"],
    # Leaves get their exact JSON type name. Containers do not, as that would describe
    # their whole nested content.
    ["*",
     "variant_get(_id_v, '$', 'string') AS _id_s",
     "schema_of_variant(_city_v) AS _city_t",
     "schema_of_variant(_tmin_v) AS _tmin_t",
     "schema_of_variant(_tmax_v) AS _tmax_t",
     "schema_of_variant(_gust_v) AS _gust_t",
     "schema_of_variant(_en_v) AS _en_t"],
]

_METRIC_TYPES = ("_tmin_t", "_tmax_t", "_gust_t")
# A leaf of the right type shows that all containers around it have theirs.
_VALID = " AND ".join(["_parsed", "_city_t = 'STRING'", "_n_days > 0", "_en_t IN ('STRING', 'VOID')"]
                      + [_NUMBER_SQL.format(t=t) for t in _METRIC_TYPES])
_WRONG_TYPE = " OR ".join([
    _sql_wrong("_city_t", "(_city_t = 'STRING')"),
    *[_sql_wrong(t, _NUMBER_SQL.format(t=t)) for t in _METRIC_TYPES],
    _sql_wrong("_en_t", "(_en_t = 'STRING')"),
    _sql_wrong_container("$", "_place IS NOT NULL"),
    _sql_wrong_container("$.previsione_giorno", "_n_days IS NOT NULL"),
    _sql_wrong_container(_DAY, f"_tm IS NOT NULL OR try_variant_get(_loc, '{_DAY}', 'struct<data: boolean>') IS NOT NULL"),
    _sql_wrong_container(f"{_DAY}.tempo_medio", "_tm IS NOT NULL"),
    _sql_wrong_container(f"{_DAY}.tempo_medio.descrizione_uv", "_tm.descrizione_uv IS NOT NULL"),
])


def _sql_day_number(path: str) -> str:
    """A number of a day's object, as a double; NULL if it is of another type or missing."""
    v = f"variant_get(d, '$.tempo_medio.{path}', 'variant')"
    return f"CASE WHEN {_NUMBER_SQL.format(t=f'schema_of_variant({v})')} THEN variant_get({v}, '$', 'double') END"


_UV = "variant_get(d, '$.tempo_medio.descrizione_uv.en', 'variant')"
_DAYS = ("transform(_days, d -> named_struct("
         "'forecast_date', CASE WHEN schema_of_variant(variant_get(d, '$.data', 'variant')) = 'STRING' "
         "THEN try_to_date(variant_get(d, '$.data', 'string'), 'yyyy-MM-dd') END, "
         f"'min_temp', {_sql_day_number('t_min')}, 'max_temp', {_sql_day_number('t_max')}, 'wind_kmh', {_sql_day_number('raffica')}, "
         f"'radiations', CASE WHEN schema_of_variant({_UV}) = 'STRING' THEN variant_get({_UV}, '$', 'string') END, "
         f"'uv_given', coalesce(schema_of_variant({_UV}) IN ('STRING', 'VOID'), false)))")

DERIVED_SQL = {
    "parsed": "_parsed",
    "city": "CASE WHEN _parsed AND _city_t = 'STRING' THEN variant_get(_city_v, '$', 'string') END",
    "payload_id": (
        "CASE WHEN NOT _parsed THEN NULL "
        # Longer numbers than a decimal holds are doubles by now; their digits are still in the body.
        "WHEN schema_of_variant(_id_v) = 'DOUBLE' THEN "
        "coalesce(nullif(regexp_extract(get_json_object(body, '$.localita.id'), '^-?[0-9]+$', 0), ''), "
        + _sql_plain("_id_s") + ") "
        "ELSE _id_s END"
    ),
    "n_days": "CASE WHEN _parsed THEN _n_days END",
    "forecast_date": "try_to_date(variant_get(_date_v, '$', 'string'), 'yyyy-MM-dd')",
    "min_temp": "variant_get(_tmin_v, '$', 'double')",
    "max_temp": "variant_get(_tmax_v, '$', 'double')",
    "wind_kmh": "variant_get(_gust_v, '$', 'double')",
    "radiations": "variant_get(_en_v, '$', 'string')",
    # Most records are valid, so that is settled first and the reasons only for the rest.
    "reason": (
        "CASE WHEN status IS NULL THEN 'transport_error' "
        "WHEN status <> 200 THEN 'http_status' "
        f"WHEN {_VALID} THEN NULL "
        f"WHEN NOT _parsed OR {_WRONG_TYPE} THEN 'malformed' "
        "WHEN coalesce(_city_t, 'VOID') = 'VOID' THEN 'missing_city' "
        "WHEN coalesce(_n_days, 0) = 0 THEN 'no_forecast_day' "
        "ELSE 'missing_metric' END"
    ),
    "days": _DAYS,
    "altitude": _sql_decimal("altitudine"),
    "latitude": _sql_decimal("lat"),
    "longitude": _sql_decimal("lon"),
}


def describe_bodies(df: DataFrame, keep: list[str], derived: list[str]) -> DataFrame:
    """Replace ``status``/``body`` of ``df`` by payload columns.

    Returns ``keep`` columns, ``status`` and the ``derived`` columns chosen from:

    ``parsed``        body is a strict JSON object
    ``city``          ``localita.localita`` when it is a string
    ``payload_id``    ``localita.id`` as text (numbers in plain digits)
    ``n_days``        length of ``previsione_giorno`` when it is an array
    ``forecast_date`` ``data`` of the first day as a DATE
    ``min_temp``, ``max_temp``, ``wind_kmh``, ``radiations``
                      first-day metrics, NaN kept
    ``reason``        null for a valid record, else the first reject reason
    ``days``          the metrics of every day in the list, null where they
                      have the wrong type
    ``altitude``, ``latitude``, ``longitude``
                      position, from numbers or quoted decimal numbers

    The work is staged as a chain of projections, each materialising the
    variants the next one reads several times; a single nested expression
    would let the optimizer re-evaluate the parse inside every branch of the
    reason's CASE WHEN. The expressions are SQL text, parsed once by Spark.
    """
    accept_repeated_keys(df)
    base = [f"`{k}`" for k in (*keep, "status")]
    out = df.selectExpr(*base, *_STAGES[0])
    for stage in _STAGES[1:]:
        cols = [c for c in stage if c != "*"]
        carried = [c for c in out.columns if c not in (*keep, "status")] if "*" in stage else []
        out = out.selectExpr(*base, *carried, *cols)
    return out.selectExpr(*base, *[f"{DERIVED_SQL[name]} AS `{name}`" for name in derived])
