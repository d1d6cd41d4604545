"""Plain-Python restatements of the validation rules, for checking Spark
results row by row on small tables."""

from __future__ import annotations

import json
import math


def _is_num(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


_ABSENT = object()


def classify(status, body):
    """(reason, record) for one response; record is None unless valid."""
    if status is None:
        return "transport_error", None
    if status != 200:
        return "http_status", None
    try:
        o = json.loads(body) if body is not None else _ABSENT
    except ValueError:
        return "malformed", None
    if not isinstance(o, dict):
        return "malformed", None
    loc = o.get("localita", _ABSENT)
    wrong = False
    city = days = day0 = tm = uv = _ABSENT
    t = {}
    if loc is not _ABSENT and loc is not None:
        if not isinstance(loc, dict):
            wrong = True
        else:
            city = loc.get("localita", _ABSENT)
            if city not in (_ABSENT, None) and not isinstance(city, str):
                wrong = True
            days = loc.get("previsione_giorno", _ABSENT)
            if days not in (_ABSENT, None):
                if not isinstance(days, list):
                    wrong = True
                elif days:
                    day0 = days[0]
                    if day0 is not None and not isinstance(day0, dict):
                        wrong = True
                    elif isinstance(day0, dict):
                        tm = day0.get("tempo_medio", _ABSENT)
                        if tm not in (_ABSENT, None) and not isinstance(tm, dict):
                            wrong = True
                        elif isinstance(tm, dict):
                            for k in ("t_min", "t_max", "raffica"):
                                v = tm.get(k, _ABSENT)
                                t[k] = v
                                if v not in (_ABSENT, None) and not _is_num(v):
                                    wrong = True
                            uv = tm.get("descrizione_uv", _ABSENT)
                            if uv not in (_ABSENT, None) and not isinstance(uv, dict):
                                wrong = True
                            elif isinstance(uv, dict):
                                en = uv.get("en", _ABSENT)
                                t["en"] = en
                                if en not in (_ABSENT, None) and not isinstance(en, str):
                                    wrong = True
    if wrong:
        return "malformed", None
    if not isinstance(city, str):
        return "missing_city", None
    if not isinstance(days, list) or not days:
        return "no_forecast_day", None
    if not isinstance(tm, dict) or not isinstance(uv, dict) or "en" not in t:
        return "missing_metric", None
    if any(t.get(k) in (_ABSENT, None) for k in ("t_min", "t_max", "raffica")):
        return "missing_metric", None
    pid = loc.get("id")
    pid = None if pid is None else (pid if isinstance(pid, str) else str(pid))
    rec = dict(city=city, id=pid, min_temp=float(t["t_min"]), max_temp=float(t["t_max"]),
               wind_kmh=float(t["raffica"]), radiations=t["en"])
    return None, rec


def current_rows(rows):
    """Latest fetched_at per seq."""
    best = {}
    for r in rows:
        cur = best.get(r["seq"])
        if cur is None or r["fetched_at"] > cur["fetched_at"]:
            best[r["seq"]] = r
    return best


def flags(rec):
    def ge(x, lim):
        return 0 if math.isnan(x) else int(x >= lim)

    def le(x, lim):
        return 0 if math.isnan(x) else int(x <= lim)

    return (le(rec["min_temp"], 0.0), ge(rec["max_temp"], 35.0),
            int(rec["radiations"] in ("high", "very high")), ge(rec["wind_kmh"], 100.0))
