"""Fragments of the DuckDB reference SQL that states the jobs' rules.

The jobs themselves never run SQL text; these fragments only build the
reference queries next to each job, which the tests run in DuckDB.
"""

from __future__ import annotations

TIMESTAMP_RE = r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?"
TIMESTAMP_STRICT_RE = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?"


def shift_sql(x: str, y: str) -> tuple[str, str]:
    """The datum shift of (x, y) as two SQL expressions (lng, lat)."""
    r = f"(sqrt(({x})*({x}) + ({y})*({y})) + 0.00002*sin(({y})*pi()*3000.0/180.0))"
    a = f"(atan2({y}, {x}) + 0.000003*cos(({x})*pi()*3000.0/180.0))"
    return f"({r}*cos({a}) + 0.0065)", f"({r}*sin({a}) + 0.006)"


def timestamp_sql(col: str, strict: bool = False) -> str:
    pattern = TIMESTAMP_STRICT_RE if strict else TIMESTAMP_RE
    return (f"CASE WHEN regexp_full_match({col}, '{pattern}') "
            f"THEN TRY_CAST(substr({col}, 1, 19) AS TIMESTAMP) END")


def date_sql(col: str) -> str:
    return (rf"TRY_CAST(CASE WHEN regexp_matches({col}, '^\d{{4}}-\d{{1,2}}-\d{{1,2}}') THEN "
            rf"regexp_extract({col}, '^(\d{{4}})-', 1) || '-' || "
            rf"lpad(regexp_extract({col}, '^\d{{4}}-(\d{{1,2}})-', 1), 2, '0') || '-' || "
            rf"lpad(regexp_extract({col}, '^\d{{4}}-\d{{1,2}}-(\d{{1,2}})', 1), 2, '0') END AS DATE)")


def int_or_zero_sql(col: str, kind: str = "INTEGER") -> str:
    return (f"CASE WHEN {col} IS NULL OR {col} = '' THEN 0 "
            f"WHEN regexp_full_match({col}, '[0-9]+') THEN TRY_CAST({col} AS {kind}) END")


def path_sql(node: str, parent: str) -> str:
    return (f"CASE WHEN {parent} IS NOT NULL AND {parent} <> '' "
            f"THEN '/' || {parent} || '/' || {node} || '/' ELSE '/' || {node} || '/' END")


def polygon_sql(col: str) -> str:
    pts = (f"list_transform(string_split(regexp_replace({col}, ';+$', ''), ';'), "
           f"lambda p: list_transform(string_split(p, ','), lambda v: TRY_CAST(v AS DOUBLE)))")
    lng, lat = shift_sql("xy[1]", "xy[2]")
    ok = f"list_bool_and(list_transform({pts}, lambda xy: len(xy) = 2 AND xy[1] IS NOT NULL AND xy[2] IS NOT NULL))"
    return (f"CASE WHEN {col} IS NULL OR {col} IN ('', 'null') THEN NULL WHEN {ok} "
            f"THEN CAST(to_json(list_transform({pts}, lambda xy: [{lng}, {lat}])) AS VARCHAR) END")


def lines_sql(col: str) -> str:
    stripped = f"regexp_replace({col}, '(</br>)+$', '')"
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN {col} = '' THEN '[\"\"]' "
            f"WHEN {stripped} = '' THEN NULL "
            f"ELSE CAST(to_json(string_split({stripped}, '</br>')) AS VARCHAR) END")


def waste_sql(col: str) -> str:
    stripped = f"regexp_replace({col}, ',+$', '')"
    items = f"string_split({stripped}, ',')"
    code = ("coalesce(CAST(CASE TRY_CAST(v AS INTEGER) WHEN 5 THEN 1 WHEN 6 THEN 2 WHEN 7 THEN 3 "
            "WHEN 8 THEN 4 WHEN 9 THEN 5 WHEN 10 THEN 6 END AS VARCHAR), '')")
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN {stripped} = '' THEN '' "
            f"WHEN list_bool_and(list_transform({items}, lambda v: regexp_full_match(v, '[0-9]+'))) "
            f"THEN array_to_string(list_transform({items}, lambda v: {code}), ',') END")


def routes_sql(lng: str, lat: str) -> str:
    """Routes JSON: ``;`` routes, ``,`` points, empty longitude routes skipped."""
    kept = (f"list_filter(list_transform(string_split({lng}, ';'), "
            f"lambda x, i: {{'x': x, 'y': string_split({lat}, ';')[i]}}), lambda e: e.x <> '')")
    xs = "list_transform(string_split(regexp_replace(e.x, ',+$', ''), ','), lambda v: TRY_CAST(v AS DOUBLE))"
    ys = "list_transform(string_split(regexp_replace(e.y, ',+$', ''), ','), lambda v: TRY_CAST(v AS DOUBLE))"
    parsed = f"list_transform({kept}, lambda e: {{'xs': {xs}, 'ys': {ys}, 'y': e.y}})"
    ok_route = ("r.y IS NOT NULL AND len(r.ys) >= len(r.xs) "
                "AND list_bool_and(list_transform(r.xs, lambda v: v IS NOT NULL)) "
                "AND list_bool_and(list_transform(r.ys[1:len(r.xs)], lambda v: v IS NOT NULL))")
    plng, plat = shift_sql("r.xs[j]", "r.ys[j]")
    points = f"list_transform(range(1, len(r.xs) + 1), lambda j: [{plng}, {plat}])"
    return (f"CASE WHEN {lng} IS NULL OR {lng} = '' THEN NULL "
            f"WHEN len({kept}) = 0 THEN NULL "
            f"WHEN NOT list_bool_and(list_transform({parsed}, lambda r: coalesce({ok_route}, false))) THEN NULL "
            f"ELSE CAST(to_json(list_transform({parsed}, lambda r: {points})) AS VARCHAR) END")


USERS_CTE = "users AS (SELECT user_id AS username, row_number() OVER (ORDER BY user_id) AS id FROM member_info)"
