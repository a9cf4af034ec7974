"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each constant computes, over the stored tables registered as views under
their own names, what the query of the same name returns. The tests run both
and compare. The SQL is deliberately brute force where the Spark plan is
clever: the radius search compares every request with every store, and
matching compares every item with every document of the store, so a wrong
grid cell or a lost candidate shows up as a difference.

The texts are built from the same rule constants the Spark jobs use.
"""

from __future__ import annotations

from preciario import rules

# Unicode white space, as Java's (?U)\s sees it.
_WS = r"[\s\p{Z}\x{0B}\x{85}]"
_NUM = r"[+-]?[0-9]+(\.[0-9]+)?"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _list(values) -> str:
    return "[" + ", ".join(_q(v) for v in values) + "]::VARCHAR[]"


def _trim(e: str) -> str:
    return f"regexp_replace({e}, '^{_WS}+|{_WS}+$', '', 'g')"


def _repair(e: str) -> str:
    out = f"lower({_trim(e)})"
    for a, b in rules.TEXT_REPAIRS:
        out = f"replace({out}, {_q(a)}, {_q(b)})"
    return f"regexp_replace({out}, '{_WS}+', ' ', 'g')"


def _search_name(p: str, pr: str, b: str) -> str:
    joined = _repair(f"concat_ws(' ', coalesce({_repair(p)}, ''), coalesce({_repair(pr)}, ''), coalesce({_repair(b)}, ''))")
    bare = f"regexp_replace(strip_accents({joined}), '[^\\pL\\pN_\\s\\p{{Z}}\\x{{0B}}\\x{{85}}]', '', 'g')"
    return f"array_to_string(list_filter(string_split_regex({bare}, '{_WS}+'), lambda w: length(w) > 1), ' ')"


def _is_number(e: str) -> str:
    return f"coalesce(regexp_full_match({_trim(e)}, '{_NUM}'), false)"


def _to_number(e: str) -> str:
    return f"CASE WHEN {_is_number(e)} THEN CAST({_trim(e)} AS DOUBLE) END"


def _last_pos(text: str, pat: str) -> str:
    hit = f"instr(reverse({text}), reverse({pat}))"
    return f"(CASE WHEN {hit} > 0 THEN length({text}) - length({pat}) - ({hit} - 1) ELSE -1 END)"


def _case_map(var: str, mapping: dict, default: str) -> str:
    whens = " ".join(f"WHEN {_q(k)} THEN {v}" for k, v in mapping.items())
    return f"(CASE {var} {whens} ELSE {default} END)"


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    s_lat = f"sin((radians({lat2}) - radians({lat1})) / 2)"
    s_lon = f"sin(radians({lon2} - {lon1}) / 2)"
    a = f"({s_lat} * {s_lat} + cos(radians({lat1})) * cos(radians({lat2})) * {s_lon} * {s_lon})"
    return f"({2.0 * rules.EARTH_RADIUS_M!r} * asin(sqrt({a})))"


# ----------------------------------------------------------------- requests

_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER')"


def _coord(path: str) -> tuple[str, str]:
    t = f"json_type(jb, '{path}')"
    s = f"json_extract_string(jb, '{path}')"
    ok = f"(coalesce({t} IN {_NUMBER_TYPES}, false) OR coalesce({t} = 'VARCHAR' AND regexp_full_match({s}, '{_NUM}'), false))"
    return ok, f"CASE WHEN {ok} THEN CAST({s} AS DOUBLE) END"


_LAT_OK, _LAT = _coord("$.ubicacion_usuario.latitud")
_LON_OK, _LON = _coord("$.ubicacion_usuario.longitud")

READ_CART_REQUESTS_SQL = f"""
WITH once AS (
  SELECT DISTINCT ON (request_id) request_id, received_at, body FROM cart_requests
), typed AS (
  SELECT *,
    coalesce(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS is_obj
  FROM once
), guarded AS (
  SELECT *, CASE WHEN is_obj THEN body END AS jb FROM typed
), fields AS (
  SELECT *,
    json_type(jb, '$.ubicacion_usuario') AS loc_t,
    json_type(jb, '$.ubicacion_usuario.latitud') AS lat_t,
    json_type(jb, '$.ubicacion_usuario.longitud') AS lon_t,
    json_type(jb, '$.productos') AS items_t,
    CASE WHEN is_obj THEN {_LAT_OK} ELSE false END AS lat_ok,
    CASE WHEN is_obj THEN {_LON_OK} ELSE false END AS lon_ok,
    CASE WHEN is_obj THEN {_LAT} END AS lat_v,
    CASE WHEN is_obj THEN {_LON} END AS lon_v
  FROM guarded
), checked AS (
  SELECT *,
    coalesce(items_t = 'ARRAY' AND coalesce(list_bool_and(list_transform(
      CAST(json_extract(jb, '$.productos[*]') AS JSON[]), lambda e: json_type(e) = 'VARCHAR')), true), false) AS items_ok,
    CASE
      WHEN NOT is_obj THEN 'malformed_json'
      WHEN loc_t IS NULL OR items_t IS NULL OR (loc_t = 'OBJECT' AND (lat_t IS NULL OR lon_t IS NULL)) THEN 'missing_field'
    END AS first_reason
  FROM fields
), decided AS (
  SELECT *,
    coalesce(first_reason, CASE WHEN NOT (loc_t = 'OBJECT' AND lat_ok AND lon_ok AND items_ok) THEN 'bad_type' END) AS reason
  FROM checked
)
SELECT request_id, received_at, reason IS NULL AS valid,
  CASE WHEN reason IS NULL THEN lat_v END AS lat,
  CASE WHEN reason IS NULL THEN lon_v END AS lon,
  CASE WHEN reason IS NULL THEN json_extract_string(jb, '$.productos[*]') END AS items,
  reason
FROM decided
"""

_VALID = f"(SELECT request_id, lat, lon, items FROM ({READ_CART_REQUESTS_SQL}) WHERE valid)"

REQUEST_ITEMS_SQL = f"""
WITH pieces AS (
  SELECT request_id,
    list_filter(list_transform(string_split(array_to_string(items, ', '), ','), lambda p: lower({_trim('p')})), lambda p: p <> '') AS l
  FROM {_VALID}
), numbered AS (
  SELECT request_id, l, unnest(generate_series(1, len(l))) AS g FROM pieces
)
SELECT request_id, CAST(g - 1 AS INTEGER) AS item_pos, l[g] AS item_text FROM numbered
"""

_QTY = r"(?s)^([0-9]+(?:\.[0-9]+)?)[ \t\n\f\r]*([a-z]*)[ \t\n\f\r]*[x*]?[ \t\n\f\r]*(.*)$"
_UNIT_FACTOR = _case_map("u", {k: repr(float(v)) for k, v in rules.UNIT_FACTORS.items()}, "NULL")

EXTRACT_ITEM_QUANTITY_SQL = f"""
WITH norm AS (
  SELECT request_id, item_pos, item_text, strip_accents(lower({_trim('item_text')})) AS s FROM ({REQUEST_ITEMS_SQL})
), parts AS (
  SELECT *, regexp_matches(s, '{_QTY}') AS m,
    TRY_CAST(regexp_extract(s, '{_QTY}', 1) AS DOUBLE) AS n,
    regexp_extract(s, '{_QTY}', 2) AS u,
    regexp_extract(s, '{_QTY}', 3) AS r
  FROM norm
), scaled AS (
  SELECT *, {_UNIT_FACTOR} AS f FROM parts
)
SELECT request_id, item_pos, item_text,
  CASE WHEN m AND f IS NOT NULL THEN n * f WHEN m THEN n ELSE 1.0 END AS quantity,
  CASE WHEN m AND f IS NOT NULL THEN r WHEN m AND u <> '' THEN u || ' ' || r WHEN m THEN r ELSE s END AS text
FROM scaled
"""

_SYN = _case_map("w", {k: _q(v) for k, v in rules.SYNONYMS.items()}, "w")
_EXCL = _case_map("t", {k: _list(v) for k, v in rules.EXCLUSIONS.items()}, "[]::VARCHAR[]")

PARSED_ITEMS_SQL = f"""
WITH q AS (SELECT * FROM ({EXTRACT_ITEM_QUANTITY_SQL})
), w AS (
  SELECT *, list_transform(list_filter(list_filter(string_split_regex(text, '{_WS}+'), lambda w: w <> ''),
      lambda w: NOT list_contains({_list(rules.STOP_WORDS)}, w)), lambda w: {_SYN}) AS kept
  FROM q
), t AS (
  SELECT *, CASE WHEN len(kept) > 0 THEN array_to_string(kept, ' ') ELSE text END AS term FROM w
), k AS (
  SELECT *, list_filter(string_split_regex(term, '{_WS}+'), lambda w: length(w) >= 3) AS long_words FROM t
), tok AS (
  SELECT *, CASE WHEN len(long_words) > 0 THEN long_words ELSE [term] END AS tokens FROM k
)
SELECT request_id, item_pos, item_text, quantity, text, term, tokens,
  list_transform(tokens, lambda t: CASE WHEN length(t) > 3 AND suffix(t, 's') THEN left(t, length(t) - 1) ELSE t END) AS stems,
  list_has_any(tokens, {_list(rules.PRODUCE_WORDS)}) AS use_product,
  list_filter(flatten(list_transform(tokens, lambda t: {_EXCL})), lambda p: instr(term, p) = 0) AS exclusions
FROM tok
"""

PARSE_BASKET_ITEMS_SQL = f"SELECT request_id, item_pos, quantity, term, tokens, stems FROM ({PARSED_ITEMS_SQL})"
ITEM_SEARCH_RULES_SQL = f"SELECT request_id, item_pos, use_product, exclusions FROM ({PARSED_ITEMS_SQL})"

# ------------------------------------------------------------------- stores

_VALID_POINT = """(location IS NOT NULL AND location.type = 'Point' AND len(location.coordinates) = 2
  AND location.coordinates[1] IS NOT NULL AND location.coordinates[2] IS NOT NULL
  AND NOT isnan(location.coordinates[1]) AND NOT isnan(location.coordinates[2])
  AND location.coordinates[1] BETWEEN -180 AND 180 AND location.coordinates[2] BETWEEN -90 AND 90)"""

STORE_DIRECTORY_SQL = f"""
WITH v AS (
  SELECT location.coordinates[1] AS lon, location.coordinates[2] AS lat, cadena, direccion, doc_id
  FROM catalog_docs WHERE {_VALID_POINT}
), r AS (
  SELECT *, row_number() OVER (PARTITION BY lon, lat ORDER BY cadena NULLS FIRST, direccion NULLS FIRST, doc_id) AS rn,
    count(*) OVER (PARTITION BY lon, lat) AS documents
  FROM v
)
SELECT lon, lat, cadena AS chain, direccion AS address, documents FROM r WHERE rn = 1
"""

STORES_WITHIN_RADIUS_FULL_SQL = f"""
WITH req AS (
  SELECT request_id, lat, lon FROM {_VALID}
  WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT isnan(lat) AND NOT isnan(lon)
), s AS ({STORE_DIRECTORY_SQL}
), pairs AS (
  SELECT req.request_id, s.lon AS store_lon, s.lat AS store_lat, s.chain, s.address,
    {_haversine('req.lat', 'req.lon', 's.lat', 's.lon')} AS distance_m
  FROM req, s
)
SELECT * FROM pairs WHERE distance_m <= {rules.RADIUS_M!r}
"""

STORES_WITHIN_RADIUS_SQL = f"SELECT request_id, store_lon, store_lat, distance_m FROM ({STORES_WITHIN_RADIUS_FULL_SQL})"

_NEAR_FULL = f"""(SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY distance_m, store_lon, store_lat) AS INTEGER) AS rank
  FROM ({STORES_WITHIN_RADIUS_FULL_SQL})) WHERE rank <= {rules.STORES_PER_REQUEST})"""

NEAREST_STORES_SQL = f"SELECT request_id, rank, store_lon, store_lat, distance_m FROM {_NEAR_FULL}"

REQUESTS_WITHOUT_STORES_SQL = f"""
SELECT v.request_id, v.lat, v.lon,
  CAST((SELECT count(*) FROM ({REQUEST_ITEMS_SQL}) i WHERE i.request_id = v.request_id) AS INTEGER) AS n_items
FROM {_VALID} v
WHERE v.request_id NOT IN (SELECT request_id FROM ({STORES_WITHIN_RADIUS_SQL}))
"""

# ------------------------------------------------------------------ baskets

_TEXT = "lower(CASE WHEN use_product THEN producto ELSE nombre_simplificado END)"
_M = f"list_min(list_transform(stems, lambda s: {_last_pos('txt', 's')}))"

_LINES = f"""(
WITH near AS {_NEAR_FULL},
items AS (SELECT * FROM ({PARSED_ITEMS_SQL})),
pairs AS (SELECT * FROM near JOIN items USING (request_id)),
docs AS (
  SELECT location.coordinates[1] AS store_lon, location.coordinates[2] AS store_lat,
    doc_id, producto, nombre_simplificado, precio
  FROM catalog_docs
  WHERE len(location.coordinates) = 2 AND precio IS NOT NULL AND NOT isnan(precio) AND precio > 0
),
cand AS (
  SELECT p.request_id, p.item_pos, p.store_lon, p.store_lat, d.doc_id, d.producto, d.nombre_simplificado, d.precio,
    p.stems, p.exclusions, lower(CASE WHEN p.use_product THEN d.producto ELSE d.nombre_simplificado END) AS txt
  FROM pairs p JOIN docs d ON p.store_lon = d.store_lon AND p.store_lat = d.store_lat
),
hits AS (
  SELECT * FROM cand
  WHERE txt IS NOT NULL
    AND list_bool_and(list_transform(stems, lambda s: instr(txt, s) > 0 OR s = ''))
    AND NOT coalesce(list_bool_or(list_transform(exclusions, lambda e: {_last_pos('txt', 'e')} >= {_M})), false)
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, item_pos, store_lon, store_lat
      ORDER BY precio, producto NULLS FIRST, nombre_simplificado NULLS FIRST, doc_id) AS rn
    FROM hits) WHERE rn = 1
)
SELECT p.request_id, p.item_pos, p.item_text, p.quantity, p.term, p.store_lon, p.store_lat, p.distance_m, p.chain, p.address,
  b.doc_id, b.producto, b.precio AS unit_price,
  CASE WHEN b.doc_id IS NOT NULL THEN CAST(round(CAST(b.precio AS DECIMAL(18,4)) * CAST(p.quantity AS DECIMAL(18,6)), 2) AS DECIMAL(12,2)) END AS line_total
FROM pairs p LEFT JOIN best b
  ON p.request_id = b.request_id AND p.item_pos = b.item_pos AND p.store_lon = b.store_lon AND p.store_lat = b.store_lat
)"""

CHEAPEST_MATCH_PER_STORE_TERM_SQL = f"""
SELECT request_id, item_pos, store_lon, store_lat, doc_id, producto, unit_price FROM {_LINES} WHERE doc_id IS NOT NULL
"""

_FUEL = (
    f"CAST(round(CAST(distance_m / 1000.0 * 2.0 / {rules.KM_PER_LITRE!r} * {rules.FUEL_PRICE_PER_LITRE!r}"
    " AS DECIMAL(20,10)), 2) AS DECIMAL(12,2))"
)

_QUOTES = f"""(
WITH per_store AS (
  SELECT request_id, store_lon, store_lat, chain, address, distance_m,
    CAST(count(doc_id) AS INTEGER) AS n_found,
    CAST(count(*) - count(doc_id) AS INTEGER) AS n_missing,
    coalesce(list(item_text ORDER BY item_pos) FILTER (WHERE doc_id IS NULL), []::VARCHAR[]) AS missing,
    CAST(sum(line_total) AS DECIMAL(12,2)) AS subtotal
  FROM {_LINES}
  GROUP BY request_id, store_lon, store_lat, chain, address, distance_m
), costed AS (
  SELECT *, n_missing = 0 AS complete, {_FUEL} AS fuel_cost FROM per_store WHERE n_found > 0
), totals AS (
  SELECT *, CAST(subtotal + fuel_cost AS DECIMAL(12,2)) AS trip_total FROM costed
)
SELECT request_id,
  CAST(row_number() OVER (PARTITION BY request_id ORDER BY trip_total, distance_m, store_lon, store_lat) AS INTEGER) AS rank,
  store_lon, store_lat, chain, address, round(distance_m / 1000.0, 2) AS distance_km, n_found, n_missing, missing,
  complete, subtotal, fuel_cost, trip_total
FROM totals
)"""

OPTIMIZE_BASKETS_SQL = f"SELECT * FROM {_QUOTES}"

BASKET_QUOTE_LINES_SQL = f"""
SELECT request_id, store_lon, store_lat, item_pos, producto AS product, unit_price, quantity, line_total,
  round(distance_m / 1000.0, 2) AS distance_km
FROM {_LINES} WHERE doc_id IS NOT NULL
"""

RELATIVE_COST_SQL = f"""
SELECT request_id, store_lon, store_lat,
  CASE WHEN max(trip_total) OVER (PARTITION BY request_id) <> 0
    THEN CAST(round(CAST(trip_total * 100 AS DECIMAL(38,10)) / max(trip_total) OVER (PARTITION BY request_id)) AS INTEGER) END AS pct
FROM {_QUOTES}
"""

RECOMMEND_STORE_SQL = f"""
SELECT request_id, store_lon, store_lat, position, position = 1 AND complete AS recommended FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY complete DESC, rank) AS INTEGER) AS position
  FROM {_QUOTES})
"""

# ------------------------------------------------------------------ surveys

_HEADER_MAP = _case_map("n", {k: _q(v) for k, v in rules.HEADER_ALIASES.items()}, "NULL")

VALIDATE_SURVEY_HEADERS_SQL = f"""
WITH names AS (
  SELECT source_file,
    list_transform(string_split(regexp_replace(header_line, '^\\x{{FEFF}}', ''), ','), lambda n: {_trim('n')}) AS names
  FROM survey_files
), mapped AS (
  SELECT *, list_filter(list_transform(names, lambda n: {_HEADER_MAP}), lambda x: x IS NOT NULL) AS present FROM names
), checked AS (
  SELECT *, list_filter({_list(sorted(rules.REQUIRED_COLUMNS))}, lambda r: NOT list_contains(present, r)) AS missing FROM mapped
)
SELECT source_file, CAST(row_number() OVER (ORDER BY source_file) AS BIGINT) AS file_seq, len(missing) = 0 AS accepted, missing,
  CASE WHEN list_contains(names, 'cadena_comercial') THEN 'lower' WHEN list_contains(names, 'Cadena') THEN 'upper' END AS dialect
FROM checked
"""

LOAD_SURVEY_ROWS_SQL = f"""
SELECT r.source_file, h.file_seq, r.line_no AS row_seq,
  cadena_comercial AS chain, producto AS product, marca AS brand, presentacion AS presentation, categoria AS category,
  precio AS price, fecha_registro AS observed_raw, direccion AS address, latitud AS latitude, longitud AS longitude
FROM (SELECT DISTINCT ON (source_file, line_no) * FROM price_rows) r
JOIN ({VALIDATE_SURVEY_HEADERS_SQL}) h ON r.source_file = h.source_file AND h.accepted
"""

CANONICALIZE_CHAINS_SQL = f"""
WITH c AS (SELECT chain AS raw_chain, count(*) AS lines FROM ({LOAD_SURVEY_ROWS_SQL}) GROUP BY chain)
SELECT raw_chain, {_repair('raw_chain')} AS cleaned, a.chain, lines
FROM c LEFT JOIN chain_aliases a ON a.alias = {_repair('raw_chain')}
"""

REPAIR_PRODUCT_TEXT_SQL = f"""
SELECT raw, {_repair('raw')} AS repaired FROM (SELECT DISTINCT producto AS raw FROM price_rows WHERE producto IS NOT NULL)
"""

BUILD_SEARCH_NAMES_SQL = f"""
SELECT producto, presentacion, marca, {_search_name('producto', 'presentacion', 'marca')} AS search_name
FROM (SELECT DISTINCT producto, presentacion, marca FROM price_rows)
"""

_TAGGED = f"""(
WITH rows AS (SELECT * FROM ({LOAD_SURVEY_ROWS_SQL})),
chained AS (
  SELECT rows.*, a.chain AS canonical, {_to_number('price')} AS price_num
  FROM rows LEFT JOIN chain_aliases a ON a.alias = {_repair('rows.chain')}
),
fences AS (
  SELECT source_file, count(*) AS n_prices,
    quantile_cont(price_num, 0.25) AS q1, quantile_cont(price_num, 0.75) AS q3
  FROM chained WHERE canonical IS NOT NULL AND price_num > 0 GROUP BY source_file
),
bounded AS (
  SELECT chained.*, round(q1 - {rules.OUTLIER_MULTIPLIER!r} * (q3 - q1), 6) AS lo, round(q3 + {rules.OUTLIER_MULTIPLIER!r} * (q3 - q1), 6) AS hi
  FROM chained LEFT JOIN fences USING (source_file)
)
SELECT *, CASE
  WHEN canonical IS NULL THEN 'bad_chain'
  WHEN NOT coalesce(price_num > 0, false) THEN 'bad_price'
  WHEN NOT coalesce(price_num BETWEEN lo AND hi, false) THEN 'outlier'
  WHEN NOT ({_is_number('latitude')} AND {_is_number('longitude')}) THEN 'bad_coords'
END AS reason
FROM bounded
)"""

PRICE_OUTLIER_FENCES_SQL = f"""
WITH t AS (SELECT * FROM {_TAGGED} WHERE canonical IS NOT NULL AND price_num > 0),
q AS (
  SELECT source_file, count(*) AS n_prices, quantile_cont(price_num, 0.25) AS q1, quantile_cont(price_num, 0.75) AS q3
  FROM t GROUP BY source_file
)
SELECT source_file, n_prices, q1, q3,
  round(q1 - {rules.OUTLIER_MULTIPLIER!r} * (q3 - q1), 6) AS lower, round(q3 + {rules.OUTLIER_MULTIPLIER!r} * (q3 - q1), 6) AS upper
FROM q
"""

_OBSERVED = "coalesce(try_strptime(observed_raw, '%Y-%m-%d'), try_strptime(observed_raw, '%Y-%m-%d %H:%M:%S'))"

_CLEAN = f"""(
WITH s AS (
  SELECT source_file, file_seq, row_seq, lower(canonical) AS chain,
    coalesce({_repair('product')}, '') AS product, coalesce({_repair('brand')}, '') AS brand,
    coalesce({_repair('presentation')}, '') AS presentation, category,
    {_search_name('product', 'presentation', 'brand')} AS search_name,
    price_num AS price, observed_raw, {_OBSERVED} AS observed_at,
    lower({_trim('address')}) AS address, {_to_number('latitude')} AS lat, {_to_number('longitude')} AS lon
  FROM {_TAGGED} WHERE reason IS NULL
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, address, product, brand, presentation
    ORDER BY observed_at IS NULL DESC, observed_at DESC, row_seq DESC) AS rn
  FROM s) WHERE rn = 1
)"""

CLEAN_PRICE_ROWS_SQL = f"""
SELECT file_seq, row_seq, chain, product, brand, presentation, category, search_name, price, observed_raw,
  observed_at, address, lat, lon
FROM {_CLEAN}
"""

_REDUCED = f"""(
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY lat, lon, product
    ORDER BY file_seq DESC, observed_at IS NULL DESC, observed_at DESC, row_seq DESC) AS rn
  FROM {_CLEAN}) WHERE rn = 1
)"""

BUILD_CATALOG_FULL_REFRESH_SQL = f"""
SELECT chain AS cadena, product AS producto, brand AS marca, presentation AS presentacion, category AS categoria,
  search_name AS nombre_simplificado, price AS precio, observed_raw AS fecha_registro, address AS direccion,
  struct_pack(type := 'Point', coordinates := [lon, lat]) AS location, file_seq, row_seq
FROM {_REDUCED}
"""

CLEANING_FUNNEL_SQL = f"""
WITH h AS (SELECT source_file, file_seq FROM ({VALIDATE_SURVEY_HEADERS_SQL}) WHERE accepted),
t AS (
  SELECT source_file, count(*) AS loaded,
    count(*) FILTER (WHERE reason = 'bad_chain') AS bad_chain,
    count(*) FILTER (WHERE reason = 'bad_price') AS bad_price,
    count(*) FILTER (WHERE reason = 'outlier') AS outlier,
    count(*) FILTER (WHERE reason = 'bad_coords') AS bad_coords,
    count(*) FILTER (WHERE reason IS NULL) AS survivors
  FROM {_TAGGED} GROUP BY source_file
),
k AS (SELECT source_file, count(*) AS kept FROM {_CLEAN} GROUP BY source_file)
SELECT h.source_file, h.file_seq,
  CAST(coalesce(loaded, 0) AS BIGINT) AS loaded, CAST(coalesce(bad_chain, 0) AS BIGINT) AS bad_chain,
  CAST(coalesce(bad_price, 0) AS BIGINT) AS bad_price, CAST(coalesce(outlier, 0) AS BIGINT) AS outlier,
  CAST(coalesce(bad_coords, 0) AS BIGINT) AS bad_coords,
  CAST(coalesce(survivors, 0) - coalesce(kept, 0) AS BIGINT) AS duplicate, CAST(coalesce(kept, 0) AS BIGINT) AS kept
FROM h LEFT JOIN t USING (source_file) LEFT JOIN k USING (source_file)
"""

DEDUP_SAVINGS_SQL = f"""
SELECT b.n AS before_dedup, a.n AS after_file_dedup, c.n AS catalog_rows,
  CASE WHEN b.n > 0 THEN 1 - c.n / b.n END AS removed_share
FROM (SELECT count(*) AS n FROM {_TAGGED} WHERE reason IS NULL) b,
  (SELECT count(*) AS n FROM {_CLEAN}) a,
  (SELECT count(*) AS n FROM {_REDUCED}) c
"""

# ------------------------------------------------------------------ quality

VALIDATE_CATALOG_SQL = """
WITH v AS (
  SELECT doc_id, list_filter([
    CASE WHEN cadena IS NULL THEN 'missing_cadena' END,
    CASE WHEN producto IS NULL THEN 'missing_producto' END,
    CASE WHEN precio IS NULL THEN 'missing_precio' END,
    CASE WHEN location IS NULL THEN 'missing_location' END,
    CASE WHEN nombre_simplificado IS NULL THEN 'missing_nombre_simplificado' END,
    CASE WHEN precio < 0 THEN 'negative_price' END,
    CASE WHEN location IS NOT NULL AND coalesce(location.type <> 'Point', true) THEN 'bad_point_type' END,
    CASE WHEN location IS NOT NULL AND coalesce(len(location.coordinates) <> 2, true) THEN 'bad_coordinates' END,
    CASE WHEN location IS NOT NULL AND coalesce(len(location.coordinates) = 2, false) AND coalesce(
      location.coordinates[1] IS NULL OR location.coordinates[2] IS NULL OR isnan(location.coordinates[1])
      OR isnan(location.coordinates[2]) OR location.coordinates[1] NOT BETWEEN -180 AND 180
      OR location.coordinates[2] NOT BETWEEN -90 AND 90, true) THEN 'out_of_range' END
  ], lambda x: x IS NOT NULL) AS violations
  FROM catalog_docs
)
SELECT doc_id, len(violations) = 0 AS valid, violations FROM v
"""

AUDIT_MISSING_FIELDS_SQL = """
SELECT count(*) FILTER (WHERE nombre_simplificado = '') AS empty_search_name,
  count(*) FILTER (WHERE producto = '') AS empty_product,
  count(*) FILTER (WHERE location IS NULL) AS no_location
FROM catalog_docs
"""

_ODD = r"[^\pL\pM\pN_\s\p{Z}\x{0B}\x{85}.\-]"

AUDIT_NAMES_SQL = f"""
SELECT * FROM (
  SELECT doc_id,
    coalesce(nombre_simplificado IS NOT NULL AND length(nombre_simplificado) <= 4, false) AS short,
    coalesce(regexp_matches(nombre_simplificado, '{_ODD}'), false) AS odd,
    nombre_simplificado, producto
  FROM catalog_docs) WHERE short OR odd
"""

CATALOG_SAMPLE_SQL = """
SELECT doc_id, nombre_simplificado, producto, precio FROM catalog_docs ORDER BY doc_id LIMIT 20
"""

# ------------------------------------------------------------------- search


def _contains(field: str, word: str) -> str:
    return f"coalesce(instr(lower({field}), {_q(word.lower())}) > 0, false)"


SEARCH_INCLUDE_EXCLUDE_SQL = """
SELECT p.inc AS include, d.doc_id FROM catalog_docs d,
  (VALUES ('crema', 'dental'), ('leche', 'polvo'), ('mango', 'jugo'), ('pan', 'empanizador')) p(inc, exc)
WHERE instr(lower(d.nombre_simplificado), p.inc) > 0 AND instr(lower(d.nombre_simplificado), p.exc) = 0
"""

SEARCH_PATTERN_SQL = f"""
SELECT CAST(search_id AS INTEGER) AS search_id, doc_id, nombre_simplificado, precio FROM (
  SELECT 1 AS search_id, * FROM catalog_docs WHERE {_contains('nombre_simplificado', 'pan')}
  UNION ALL SELECT 2, * FROM catalog_docs WHERE {_contains('nombre_simplificado', 'pechuga')}
  UNION ALL SELECT 3, * FROM catalog_docs WHERE {_contains('nombre_simplificado', 'queso')}
  UNION ALL SELECT 4, * FROM catalog_docs WHERE regexp_matches(lower(nombre_simplificado), '(?s)jamon.*pavo')
  UNION ALL SELECT 5, * FROM catalog_docs
    WHERE regexp_matches(lower(nombre_simplificado), '(?s)(^|[^\\pL\\pN_])sal([^\\pL\\pN_]|$)')
)
"""

CHEAPEST_PER_TERM_SQL = """
SELECT term, rank, doc_id, nombre_simplificado, precio FROM (
  SELECT t.term, d.doc_id, d.nombre_simplificado, d.precio,
    CAST(row_number() OVER (PARTITION BY t.term ORDER BY d.precio, d.doc_id) AS INTEGER) AS rank
  FROM catalog_docs d, (VALUES ('leche'), ('crema'), ('atun'), ('mango'), ('manzana'), ('sandia')) t(term)
  WHERE instr(lower(d.nombre_simplificado), t.term) > 0 AND d.precio IS NOT NULL AND NOT isnan(d.precio)
) WHERE rank <= 5
"""

STORE_PRODUCT_LIST_SQL = f"""
SELECT location.coordinates[1] AS lon, location.coordinates[2] AS lat,
  CAST(count(DISTINCT producto) AS INTEGER) AS n_products,
  coalesce(list_sort(list(DISTINCT producto) FILTER (WHERE producto IS NOT NULL)), []::VARCHAR[]) AS products
FROM catalog_docs WHERE {_VALID_POINT}
GROUP BY 1, 2
"""

STORE_INVENTORY_SQL = """
SELECT doc_id, cadena, producto, nombre_simplificado, precio, direccion FROM catalog_docs
WHERE location.coordinates = [-99.138254, 19.436871]
"""

EXPLODE_LIST_TEXT_SQL = f"""
WITH p AS (
  SELECT reply_id,
    list_filter(list_transform(regexp_split_to_array(source_text, '[,\\n\\r]'), lambda x: lower({_trim('x')})), lambda x: x <> '') AS l
  FROM list_replies WHERE source_text IS NOT NULL
), n AS (SELECT reply_id, l, unnest(generate_series(1, len(l))) AS g FROM p)
SELECT reply_id, CAST(g - 1 AS INTEGER) AS pos, l[g] AS item_text FROM n
"""

SAMPLE_PER_TERM_SQL = """
SELECT term, rank, doc_id, producto, nombre_simplificado FROM (
  SELECT t.term, t.n, d.doc_id, d.producto, d.nombre_simplificado,
    CAST(row_number() OVER (PARTITION BY t.term ORDER BY d.doc_id) AS INTEGER) AS rank
  FROM catalog_docs d,
    (VALUES ('crema', 10, false), ('sal', 10, true), ('panela', 3, false), ('manchego', 5, false), ('oaxaca', 3, false)) t(term, n, whole)
  WHERE CASE WHEN t.whole
    THEN regexp_matches(lower(d.nombre_simplificado), '(?s)(^|[^\\pL\\pN_])' || t.term || '([^\\pL\\pN_]|$)')
    ELSE instr(lower(d.nombre_simplificado), t.term) > 0 END
) WHERE rank <= n
"""

SEARCH_MULTI_FIELD_SQL = """
SELECT search_id, doc_id, precio,
  CAST(row_number() OVER (PARTITION BY search_id ORDER BY precio ASC NULLS LAST, doc_id) AS INTEGER) AS price_rank
FROM (
  SELECT CAST(s.id AS INTEGER) AS search_id, d.doc_id, d.precio
  FROM catalog_docs d,
    (VALUES (1, 'pan', 'pan', NULL), (2, 'atun', NULL, 'fresnos 1200'), (3, 'arroz', NULL, 'fresnos 1200'),
            (4, 'huevo', NULL, 'fresnos 1200')) s(id, name, cat, addr)
  WHERE coalesce(instr(lower(d.nombre_simplificado), s.name) > 0, false)
    AND (s.cat IS NULL OR coalesce(instr(lower(d.categoria), s.cat) > 0, false))
    AND (s.addr IS NULL OR coalesce(instr(lower(d.direccion), s.addr) > 0, false))
)
"""

DISTINCT_PRODUCT_VARIANTS_SQL = f"""
SELECT w.word,
  concat_ws(' ', lower(coalesce(producto, '')), lower(coalesce(marca, '')), lower(coalesce(presentacion, ''))) AS variant,
  count(*) AS documents,
  count(DISTINCT CASE WHEN {_VALID_POINT} THEN [location.coordinates[1], location.coordinates[2]] END) AS stores
FROM catalog_docs d, (VALUES ('queso'), ('leche'), ('atun')) w(word)
WHERE coalesce(instr(lower(d.nombre_simplificado), w.word) > 0, false)
GROUP BY 1, 2
"""

AUDIT_PRICES_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE precio IS NOT NULL AND NOT isnan(precio) AND precio < 1) AS below_1,
    count(*) FILTER (WHERE precio IS NOT NULL AND NOT isnan(precio) AND precio > 5000) AS above_5000
  FROM catalog_docs
), h AS (
  SELECT coalesce(list(struct_pack(doc_id := doc_id, nombre_simplificado := nombre_simplificado, precio := precio) ORDER BY doc_id),
    []) AS high_samples
  FROM (SELECT * FROM catalog_docs WHERE precio IS NOT NULL AND NOT isnan(precio) AND precio > 5000 ORDER BY doc_id LIMIT 5)
)
SELECT below_1, above_5000, high_samples FROM c, h
"""

CATALOG_AUDIT_SQL = f"""
SELECT count(*) AS documents,
  (SELECT count(*) FROM ({STORE_DIRECTORY_SQL})) AS stores,
  count(*) FILTER (WHERE nombre_simplificado = '') AS empty_search_name,
  count(*) FILTER (WHERE producto = '') AS empty_product,
  count(*) FILTER (WHERE location IS NULL) AS no_location,
  count(*) FILTER (WHERE nombre_simplificado IS NOT NULL AND length(nombre_simplificado) <= 4) AS short_names,
  count(*) FILTER (WHERE coalesce(regexp_matches(nombre_simplificado, '{_ODD}'), false)) AS odd_names,
  count(*) FILTER (WHERE precio IS NOT NULL AND NOT isnan(precio) AND precio < 1) AS below_1,
  count(*) FILTER (WHERE precio IS NOT NULL AND NOT isnan(precio) AND precio > 5000) AS above_5000,
  (SELECT count(*) FROM ({VALIDATE_CATALOG_SQL}) WHERE NOT valid) AS invalid
FROM catalog_docs
"""

REFERENCE_SQL = {
    "read_cart_requests": READ_CART_REQUESTS_SQL,
    "request_items": REQUEST_ITEMS_SQL,
    "extract_item_quantity": EXTRACT_ITEM_QUANTITY_SQL,
    "parse_basket_items": PARSE_BASKET_ITEMS_SQL,
    "item_search_rules": ITEM_SEARCH_RULES_SQL,
    "store_directory": STORE_DIRECTORY_SQL,
    "stores_within_radius": STORES_WITHIN_RADIUS_SQL,
    "nearest_stores": NEAREST_STORES_SQL,
    "requests_without_stores": REQUESTS_WITHOUT_STORES_SQL,
    "cheapest_match_per_store_term": CHEAPEST_MATCH_PER_STORE_TERM_SQL,
    "optimize_baskets": OPTIMIZE_BASKETS_SQL,
    "basket_quote_lines": BASKET_QUOTE_LINES_SQL,
    "validate_survey_headers": VALIDATE_SURVEY_HEADERS_SQL,
    "load_survey_rows": LOAD_SURVEY_ROWS_SQL,
    "canonicalize_chains": CANONICALIZE_CHAINS_SQL,
    "repair_product_text": REPAIR_PRODUCT_TEXT_SQL,
    "build_search_names": BUILD_SEARCH_NAMES_SQL,
    "price_outlier_fences": PRICE_OUTLIER_FENCES_SQL,
    "clean_price_rows": CLEAN_PRICE_ROWS_SQL,
    "build_catalog_full_refresh": BUILD_CATALOG_FULL_REFRESH_SQL,
    "cleaning_funnel": CLEANING_FUNNEL_SQL,
    "dedup_savings": DEDUP_SAVINGS_SQL,
    "validate_catalog": VALIDATE_CATALOG_SQL,
    "audit_missing_fields": AUDIT_MISSING_FIELDS_SQL,
    "audit_names": AUDIT_NAMES_SQL,
    "catalog_sample": CATALOG_SAMPLE_SQL,
    "search_include_exclude": SEARCH_INCLUDE_EXCLUDE_SQL,
    "search_pattern": SEARCH_PATTERN_SQL,
    "cheapest_per_term": CHEAPEST_PER_TERM_SQL,
    "store_product_list": STORE_PRODUCT_LIST_SQL,
    "store_inventory": STORE_INVENTORY_SQL,
    "sample_per_term": SAMPLE_PER_TERM_SQL,
    "search_multi_field": SEARCH_MULTI_FIELD_SQL,
    "distinct_product_variants": DISTINCT_PRODUCT_VARIANTS_SQL,
    "audit_prices": AUDIT_PRICES_SQL,
    "catalog_audit": CATALOG_AUDIT_SQL,
}
