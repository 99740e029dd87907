"""Reference SQL (DuckDB) stating what each job returns.

``PRELUDE`` re-derives, straight from the landing tables (``deliveries``,
``hotel_lines``, ``arrival_lines``, ``spend_lines``, ``region_map``), the
validation report, the parsed observations and both conformed facts as common
table expressions. Each query constant is a final SELECT over them. The
expressions are written out independently of the Spark code, so comparing the
two checks the jobs rather than restating them.
"""

from __future__ import annotations

# Unicode white space as a regular-expression class (RE2 syntax).
_WS = r"[\s\x{0B}\x{85}\p{Z}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _unquote(x: str) -> str:
    return (f"(CASE WHEN length({x}) >= 2 AND starts_with({x}, '\"') AND ends_with({x}, '\"') "
            f"THEN replace(substr({x}, 2, length({x}) - 2), '\"\"', '\"') ELSE {x} END)")


def _label(x: str) -> str:
    return f"nullif({_strip(_unquote(x))}, '')"


def _region(x: str) -> str:
    return f"regexp_replace({_label(x)}, '^[0-9]{{2}}{_WS}+', '')"


def _number(x: str) -> str:
    s = _strip(x)
    t = f"replace(replace({s}, '.', ''), ',', '.')"
    return (f"(CASE WHEN {s} IN ('', '..', '.', 'nan') THEN NULL "
            f"WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({t} AS DOUBLE) END)")


def _freq(p: str) -> str:
    return (f"(CASE WHEN regexp_full_match({p}, '[0-9]{{4}}M(0[1-9]|1[0-2])') THEN 'month' "
            f"WHEN regexp_full_match({p}, '[0-9]{{4}}T[1-4]') THEN 'quarter' "
            f"WHEN regexp_full_match({p}, '[0-9]{{4}}') THEN 'year' END)")


def _period_date(p: str) -> str:
    f = _freq(p)
    return (f"(CASE {f} WHEN 'month' THEN make_date(CAST(substr({p}, 1, 4) AS INTEGER), "
            f"CAST(substr({p}, 6, 2) AS INTEGER), 1) "
            f"WHEN 'quarter' THEN make_date(CAST(substr({p}, 1, 4) AS INTEGER), "
            f"CAST(substr({p}, 6, 1) AS INTEGER) * 3 - 2, 1) "
            f"WHEN 'year' THEN make_date(CAST(substr({p}, 1, 4) AS INTEGER), 1, 1) END)")


def _latin1(b: str) -> str:
    return (f"array_to_string(list_transform(range(octet_length({b})), "
            f"lambda i: chr(CAST(('0x' || substr(hex({b}), CAST(2 * i + 1 AS INTEGER), 2)) AS INTEGER))), '')")


def _decode(raw: str, line_no: str, enc: str) -> str:
    body = (f"(CASE WHEN {line_no} = 1 AND starts_with(hex({raw}), 'EFBBBF') "
            f"THEN unhex(substr(hex({raw}), 7)) ELSE {raw} END)")
    text = f"(CASE WHEN {enc} = 'latin-1' THEN {_latin1(body)} ELSE decode({body}) END)"
    return f"regexp_replace({text}, '\\r$', '')"


_HEADERS = {
    "hotel": ["Comunidades y Ciudades Autónomas", "Provincias", "Viajeros y pernoctaciones",
              "Residencia: Nivel 2", "Periodo", "Total"],
    "arrivals": ["Comunidades autónomas", "Tipo de dato", "Periodo", "Total"],
    "spend": ["Comunidades  autónomas", "Tipo de dato", "Gastos y duración media de los viajes",
              "Periodo", "Total"],
}


def _list(values: list[str]) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


_HEADER_OK = "CASE export " + " ".join(
    f"WHEN '{e}' THEN list_has_all(header, {_list(cols)})" for e, cols in _HEADERS.items()
) + " ELSE false END"


def _obs(export: str, table: str, columns: dict[str, str]) -> str:
    """CTE body: parsed lines of readable landings of one export."""
    pos = ", ".join(f"list_position(header, '{name}') AS pos_{key}" for key, name in columns.items())
    cells = {key: _unquote(f"cells[pos_{key}]") for key in columns}
    exprs = [f"{_region(cells['region'])} AS region"]
    for key in columns:
        if key in ("region", "period", "value"):
            continue
        exprs.append(f"{_label(cells[key])} AS {key}")
    period = _label(cells["period"])
    exprs += [f"{period} AS period", f"{_freq(period)} AS freq", f"{_period_date(period)} AS date",
              f"{_number(cells['value'])} AS value", f"{cells['value']} AS value_cell"]
    return f"""(
  SELECT source_file, line_no, delivery_id, len(cells) = len(header) AS well_formed, {", ".join(exprs)}
  FROM (
    SELECT r.source_file, r.header, l.delivery_id, l.line_no, {pos},
           string_split({_decode("l.raw", "l.line_no", "r.encoding")}, ';') AS cells
    FROM (SELECT delivery_id, line_no, any_value(raw) AS raw FROM {table}
          WHERE line_no > 1 GROUP BY delivery_id, line_no) l
    JOIN readable r ON r.delivery_id = l.delivery_id AND r.export = '{export}'
  )
)"""


PRELUDE = f"""WITH
lines_all AS (
  SELECT 'hotel' AS export, delivery_id, line_no, raw FROM hotel_lines
  UNION ALL SELECT 'arrivals', delivery_id, line_no, raw FROM arrival_lines
  UNION ALL SELECT 'spend', delivery_id, line_no, raw FROM spend_lines
),
per_line AS (
  SELECT export, delivery_id, line_no, count(*) AS copies,
         bool_and(try(decode(raw)) IS NOT NULL) AS valid, any_value(raw) AS raw
  FROM lines_all GROUP BY export, delivery_id, line_no
),
per_delivery AS (
  SELECT export, delivery_id, count(*) AS landed_lines, sum(copies) AS line_rows,
         min(line_no) AS min_line, max(line_no) AS max_line, bool_and(valid) AS all_valid,
         max(CASE WHEN line_no = 1 THEN raw END) AS first_raw
  FROM per_line GROUP BY export, delivery_id
),
checked AS (
  SELECT d.delivery_id, d.source_file, d.export, d.received_at, d.line_count,
         coalesce(p.landed_lines, 0) AS landed_lines,
         coalesce(p.line_rows, 0) - coalesce(p.landed_lines, 0) AS repeated_lines,
         coalesce(coalesce(p.landed_lines, 0) = d.line_count AND (coalesce(p.landed_lines, 0) = 0
                  OR (p.min_line = 1 AND p.max_line = d.line_count)), false) AS complete,
         CASE WHEN NOT coalesce(p.all_valid, true) THEN 'latin-1'
              WHEN starts_with(hex(p.first_raw), 'EFBBBF') THEN 'utf-8-bom' ELSE 'utf-8' END AS encoding,
         p.first_raw
  FROM deliveries d LEFT JOIN per_delivery p ON p.delivery_id = d.delivery_id AND p.export = d.export
),
headed AS (
  SELECT *, CASE WHEN first_raw IS NOT NULL THEN list_transform(
           string_split({_decode("first_raw", "1", "encoding")}, ';'),
           lambda c: {_strip(_unquote(_strip("c")))}) END AS header
  FROM checked
),
validated AS (
  SELECT delivery_id, source_file, export, received_at, line_count, landed_lines, repeated_lines,
         complete, encoding, header, coalesce({_HEADER_OK}, false) AS header_ok,
         complete AND row_number() OVER (PARTITION BY source_file
             ORDER BY complete DESC, received_at DESC, delivery_id DESC) = 1 AS is_current
  FROM headed
),
readable AS (SELECT * FROM validated WHERE is_current AND header_ok),
obs_hotel AS {_obs("hotel", "hotel_lines", {"region": _HEADERS["hotel"][0], "province": "Provincias", "metric": "Viajeros y pernoctaciones", "residence": "Residencia: Nivel 2", "period": "Periodo", "value": "Total"})},
obs_arrivals AS {_obs("arrivals", "arrival_lines", {"region": _HEADERS["arrivals"][0], "data_type": "Tipo de dato", "period": "Periodo", "value": "Total"})},
obs_spend AS {_obs("spend", "spend_lines", {"region": _HEADERS["spend"][0], "data_type": "Tipo de dato", "metric": "Gastos y duración media de los viajes", "period": "Periodo", "value": "Total"})},
hotel_kept AS (
  SELECT date, coalesce(region, 'Total Nacional') AS label, metric, value,
         CASE WHEN residence IS NULL THEN 'All guests'
              WHEN residence = 'Residentes en España' THEN 'Domestic (Spain)'
              WHEN residence = 'Residentes en el Extranjero' THEN 'International' END AS market
  FROM obs_hotel
  WHERE well_formed AND province IS NULL AND freq = 'month' AND date IS NOT NULL
),
conform_hotel AS (
  SELECT k.date, m.region, k.market,
         sum(CASE WHEN k.metric = 'Viajero' THEN coalesce(k.value, 0) END) AS travellers,
         sum(CASE WHEN k.metric = 'Pernoctaciones' THEN coalesce(k.value, 0) END) AS overnight_stays
  FROM hotel_kept k JOIN region_map m ON m.label = k.label
  WHERE k.market IS NOT NULL AND k.metric IN ('Viajero', 'Pernoctaciones')
  GROUP BY k.date, m.region, k.market
),
arr AS (
  SELECT o.date, m.region, avg(o.value) AS tourists
  FROM obs_arrivals o JOIN region_map m ON m.label = o.region
  WHERE o.well_formed AND o.data_type = 'Dato base' AND o.freq = 'month' AND o.date IS NOT NULL
  GROUP BY o.date, m.region
),
spd AS (
  SELECT o.date, m.region,
         avg(CASE WHEN o.metric = 'Gasto total' THEN o.value END) AS spend_meur,
         avg(CASE WHEN o.metric = 'Gasto medio por persona' THEN o.value END) AS spend_per_tourist_eur,
         avg(CASE WHEN o.metric = 'Gasto medio diario por persona' THEN o.value END) AS spend_per_day_eur,
         avg(CASE WHEN o.metric = 'Duración media de los viajes' THEN o.value END) AS avg_stay_days
  FROM obs_spend o JOIN region_map m ON m.label = o.region
  WHERE o.well_formed AND o.data_type = 'Dato base' AND o.freq = 'month' AND o.date IS NOT NULL
    AND o.metric IN ('Gasto total', 'Gasto medio por persona', 'Gasto medio diario por persona',
                     'Duración media de los viajes')
  GROUP BY o.date, m.region
  HAVING count(o.value) > 0
),
conform_international AS (
  SELECT coalesce(a.date, s.date) AS date, coalesce(a.region, s.region) AS region, a.tourists,
         s.spend_meur, s.spend_per_tourist_eur, s.spend_per_day_eur, s.avg_stay_days
  FROM arr a FULL JOIN spd s ON a.date = s.date AND a.region = s.region
),
nights AS (
  SELECT region, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         overnight_stays AS nights
  FROM conform_hotel WHERE market = 'All guests'
),
intl AS (
  SELECT *, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month
  FROM conform_international
),
dim_date AS (
  SELECT date, CAST(year(date) * 100 + month(date) AS INTEGER) AS date_key,
         CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(quarter(date) AS INTEGER) AS quarter, strftime(date, '%b') AS month_name,
         CASE WHEN month(date) BETWEEN 6 AND 9 THEN 'Peak (Jun-Sep)'
              WHEN month(date) IN (4, 5, 10) THEN 'Shoulder (Apr-May, Oct)' ELSE 'Low (Nov-Mar)' END AS season,
         date BETWEEN DATE '2020-03-01' AND DATE '2021-12-01' AS is_covid_period
  FROM (SELECT date FROM conform_hotel UNION SELECT date FROM conform_international)
),
dim_region AS (
  SELECT CAST(row_number() OVER (ORDER BY encode(region)) AS INTEGER) AS region_key, region, is_island
  FROM (SELECT region, bool_or(is_island) AS is_island FROM region_map GROUP BY region)
),
hotel_view AS (
  SELECT c.date, d.year, d.month, d.month_name, d.season, c.region, c.market, c.travellers, c.overnight_stays
  FROM conform_hotel c JOIN dim_date d ON d.date = c.date
),
intl_view AS (
  SELECT c.date, d.year, d.month, d.season, c.region, d.date_key, r.region_key, c.tourists, c.spend_meur,
         c.spend_per_tourist_eur, c.spend_per_day_eur, c.avg_stay_days
  FROM conform_international c JOIN dim_date d ON d.date = c.date JOIN dim_region r ON r.region = c.region
)
"""


def _r(x: str, places: int) -> str:
    """Round half away from zero (DuckDB's round on doubles)."""
    return f"round({x}, {places})"


def _div(a: str, b: str) -> str:
    return f"({a}) / nullif({b}, 0)"


QUERIES: dict[str, str] = {}

QUERIES["validate_deliveries"] = """
SELECT delivery_id, source_file, export, landed_lines, repeated_lines, complete, encoding, header_ok, is_current
FROM validated"""

QUERIES["quarantined_landings"] = """
SELECT delivery_id, source_file, export,
       CASE WHEN NOT complete THEN 'incomplete' ELSE 'bad_header' END AS reason
FROM validated WHERE NOT complete OR NOT header_ok"""

QUERIES["current_deliveries"] = """
SELECT source_file, arg_max(export, (received_at, delivery_id)) AS export, count(*) AS landings,
       max(CASE WHEN is_current THEN delivery_id END) AS delivery_id,
       max(CASE WHEN is_current THEN received_at END) AS received_at,
       CASE WHEN max(CASE WHEN is_current THEN delivery_id END) IS NOT NULL THEN 'current'
            ELSE 'no_complete_landing' END AS status
FROM validated GROUP BY source_file"""

_ALL_OBS = """(SELECT value_cell, period FROM obs_hotel WHERE well_formed
   UNION ALL SELECT value_cell, period FROM obs_arrivals WHERE well_formed
   UNION ALL SELECT value_cell, period FROM obs_spend WHERE well_formed)"""

QUERIES["normalize_numbers"] = f"""
SELECT cell, {_number("cell")} AS value,
       CASE WHEN cell IS NULL OR {_strip("cell")} IN ('', '..', '.', 'nan') THEN 'missing'
            WHEN {_number("cell")} IS NOT NULL THEN 'number' ELSE 'junk' END AS status,
       count(*) AS lines
FROM (SELECT value_cell AS cell FROM {_ALL_OBS}) GROUP BY cell"""

QUERIES["normalize_periods"] = f"""
SELECT period, {_freq("period")} AS freq, {_period_date("period")} AS date, count(*) AS lines
FROM {_ALL_OBS} GROUP BY period"""

QUERIES["parse_hotel_export"] = """
SELECT source_file, line_no, region, province, metric, residence, period, freq, date, value
FROM obs_hotel WHERE well_formed"""

QUERIES["parse_arrivals_export"] = """
SELECT source_file, line_no, region, data_type, period, freq, date, value
FROM obs_arrivals WHERE well_formed"""

QUERIES["parse_spend_export"] = """
SELECT source_file, line_no, region, data_type, metric, period, freq, date, value
FROM obs_spend WHERE well_formed"""

QUERIES["rejected_observations"] = """
SELECT * FROM (SELECT source_file, line_no, 'hotel' AS export,
       CASE WHEN NOT well_formed THEN 'cell_count'
            WHEN province IS NOT NULL THEN 'province'
            WHEN NOT coalesce(freq = 'month' AND date IS NOT NULL, false) THEN 'not_monthly'
            WHEN coalesce(region, 'Total Nacional') NOT IN (SELECT label FROM region_map) THEN 'unlisted_region'
            WHEN NOT coalesce(metric IN ('Viajero', 'Pernoctaciones') AND (residence IS NULL
                 OR residence IN ('Residentes en España', 'Residentes en el Extranjero')), false)
                 THEN 'unknown_category' END AS reason
FROM obs_hotel) WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM (SELECT source_file, line_no, 'arrivals',
       CASE WHEN NOT well_formed THEN 'cell_count'
            WHEN NOT coalesce(data_type = 'Dato base', false) THEN 'not_base_data'
            WHEN NOT coalesce(freq = 'month' AND date IS NOT NULL, false) THEN 'not_monthly'
            WHEN region IS NULL OR region NOT IN (SELECT label FROM region_map) THEN 'unlisted_region' END AS reason
FROM obs_arrivals) WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM (SELECT source_file, line_no, 'spend',
       CASE WHEN NOT well_formed THEN 'cell_count'
            WHEN NOT coalesce(data_type = 'Dato base', false) THEN 'not_base_data'
            WHEN NOT coalesce(freq = 'month' AND date IS NOT NULL, false) THEN 'not_monthly'
            WHEN region IS NULL OR region NOT IN (SELECT label FROM region_map) THEN 'unlisted_region'
            WHEN NOT coalesce(metric IN ('Gasto total', 'Gasto medio por persona',
                 'Gasto medio diario por persona', 'Duración media de los viajes'), false)
                 THEN 'unknown_category' END AS reason
FROM obs_spend) WHERE reason IS NOT NULL"""

QUERIES["conform_hotel"] = "SELECT date, region, market, travellers, overnight_stays FROM conform_hotel"
QUERIES["conform_international"] = "SELECT * FROM conform_international"
QUERIES["build_dim_date"] = "SELECT * FROM dim_date"
QUERIES["build_dim_region"] = "SELECT region_key, region, is_island FROM dim_region"
QUERIES["hotel_view"] = "SELECT * FROM hotel_view"
QUERIES["intl_view"] = "SELECT * FROM intl_view"

QUERIES["build_star"] = """
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_region', count(*) FROM dim_region
UNION ALL SELECT 'dim_market', 3
UNION ALL SELECT 'fact_hotel', count(*) FROM conform_hotel
UNION ALL SELECT 'fact_international', count(*) FROM conform_international"""

QUERIES["region_month_panel"] = """
SELECT coalesce(h.region, i.region) AS region, coalesce(h.date, i.date) AS date, h.nights,
       h.nights_domestic, h.nights_international, h.guests, i.tourists, i.spend_meur
FROM (SELECT region, date,
             max(CASE WHEN market = 'All guests' THEN overnight_stays END) AS nights,
             max(CASE WHEN market = 'Domestic (Spain)' THEN overnight_stays END) AS nights_domestic,
             max(CASE WHEN market = 'International' THEN overnight_stays END) AS nights_international,
             max(CASE WHEN market = 'All guests' THEN travellers END) AS guests
      FROM conform_hotel GROUP BY region, date) h
FULL JOIN conform_international i ON i.region = h.region AND i.date = h.date"""

QUERIES["market_share"] = f"""
SELECT n.region, {_r("n.s / 1e6", 1)} AS hotel_nights_m,
       {_r(_div("100 * n.s", "(SELECT CAST(sum(CAST(nights AS DECIMAL(38, 9))) AS DOUBLE) FROM nights WHERE year = 2025 AND region = 'National total')"), 1)} AS share_nights_pct,
       {_r("i.t / 1e6", 1)} AS intl_tourists_m,
       {_r(_div("100 * i.sp", "(SELECT CAST(sum(CAST(spend_meur AS DECIMAL(38, 9))) AS DOUBLE) FROM intl WHERE year = 2025 AND region = 'National total')"), 1)} AS share_spend_pct
FROM (SELECT region, CAST(sum(CAST(nights AS DECIMAL(38, 9))) AS DOUBLE) AS s FROM nights WHERE year = 2025 GROUP BY region) n
JOIN (SELECT region, CAST(sum(CAST(tourists AS DECIMAL(38, 9))) AS DOUBLE) AS t, CAST(sum(CAST(spend_meur AS DECIMAL(38, 9))) AS DOUBLE) AS sp FROM intl WHERE year = 2025 GROUP BY region) i
  ON i.region = n.region
ORDER BY hotel_nights_m DESC NULLS LAST, region"""

QUERIES["seasonality"] = f"""
SELECT region,
       {_r(_div("100 * CAST(sum(CAST(CASE WHEN month BETWEEN 6 AND 9 THEN nights END AS DECIMAL(38, 9))) AS DOUBLE)", "CAST(sum(CAST(nights AS DECIMAL(38, 9))) AS DOUBLE)"), 1)} AS peak_share_pct,
       {_r(_div("max(nights)", "min(nights)"), 1)} AS peak_to_trough_ratio
FROM nights WHERE year = 2025 GROUP BY region
ORDER BY peak_share_pct DESC NULLS LAST, region"""

QUERIES["recovery_index"] = f"""
SELECT region, year, {_r(_div("100 * s", "first_value(s) OVER (PARTITION BY region ORDER BY year)"), 1)} AS nights_index_2019
FROM (SELECT region, year, CAST(sum(CAST(nights AS DECIMAL(38, 9))) AS DOUBLE) AS s FROM nights WHERE year BETWEEN 2019 AND 2025 GROUP BY region, year)
ORDER BY region, year"""

QUERIES["volume_vs_value"] = f"""
SELECT region, year, {_r("CAST(sum(CAST(tourists AS DECIMAL(38, 9))) AS DOUBLE) / 1e6", 2)} AS tourists_m, {_r("CAST(sum(CAST(spend_meur AS DECIMAL(38, 9))) AS DOUBLE)", 0)} AS spend_meur,
       {_r(_div("1e6 * CAST(sum(CAST(spend_meur AS DECIMAL(38, 9))) AS DOUBLE)", "CAST(sum(CAST(tourists AS DECIMAL(38, 9))) AS DOUBLE)"), 0)} AS spend_per_tourist_eur
FROM intl WHERE year IN (2019, 2023, 2024, 2025) GROUP BY region, year"""

QUERIES["guest_mix"] = f"""
SELECT region, market, {_r("CAST(sum(CAST(overnight_stays AS DECIMAL(38, 9))) AS DOUBLE) / 1e6", 1)} AS nights_m,
       {_r(_div("CAST(sum(CAST(overnight_stays AS DECIMAL(38, 9))) AS DOUBLE)", "CAST(sum(CAST(travellers AS DECIMAL(38, 9))) AS DOUBLE)"), 2)} AS avg_nights_per_guest
FROM conform_hotel WHERE year(date) = 2025 AND market <> 'All guests'
GROUP BY region, market ORDER BY region, market"""

QUERIES["latest_yoy"] = f"""
SELECT region, strftime(date, '%Y-%m') AS month, nights,
       {_r("100 * (" + _div("nights", "prev") + " - 1)", 1)} AS yoy_pct
FROM (SELECT region, date, nights, lag(nights, 12) OVER (PARTITION BY region ORDER BY date) AS prev,
             max(date) OVER (PARTITION BY region) AS latest FROM nights)
WHERE date > latest - INTERVAL 6 MONTH"""

QUERIES["growth_by_month"] = f"""
SELECT region, month, strftime(make_date(2000, month, 1), '%b') AS month_name,
       CAST(sum(CAST(CASE WHEN year = 2019 THEN nights END AS DECIMAL(38, 9))) AS DOUBLE) AS nights_2019,
       CAST(sum(CAST(CASE WHEN year = 2025 THEN nights END AS DECIMAL(38, 9))) AS DOUBLE) AS nights_2025,
       {_r("100 * (" + _div("CAST(sum(CAST(CASE WHEN year = 2025 THEN nights END AS DECIMAL(38, 9))) AS DOUBLE)", "CAST(sum(CAST(CASE WHEN year = 2019 THEN nights END AS DECIMAL(38, 9))) AS DOUBLE)") + " - 1)", 1)} AS growth_pct
FROM nights WHERE year IN (2019, 2025) GROUP BY region, month ORDER BY region, month"""

QUERIES["context_table"] = f"""
SELECT coalesce(n.region, i.region) AS region, {_r("n.s / 1e6", 1)} AS hotel_nights_m,
       {_r("i.t / 1e6", 1)} AS intl_tourists_m, {_r("i.sp / 1e3", 1)} AS intl_spend_bn_eur,
       {_r(_div("100 * n.s", "(SELECT CAST(sum(CAST(nights AS DECIMAL(38, 9))) AS DOUBLE) FROM nights WHERE year = 2025 AND region = 'National total')"), 1)} AS share_of_national_nights_pct
FROM (SELECT region, CAST(sum(CAST(nights AS DECIMAL(38, 9))) AS DOUBLE) AS s FROM nights WHERE year = 2025 GROUP BY region) n
FULL JOIN (SELECT region, CAST(sum(CAST(tourists AS DECIMAL(38, 9))) AS DOUBLE) AS t, CAST(sum(CAST(spend_meur AS DECIMAL(38, 9))) AS DOUBLE) AS sp FROM intl WHERE year = 2025 GROUP BY region) i
  ON i.region = n.region"""

_PROFILE = f"""(SELECT region, month, {_div("100 * s", "CAST(sum(CAST(s AS DECIMAL(38, 9))) OVER (PARTITION BY region) AS DOUBLE)")} AS share_pct
FROM (SELECT region, month, CAST(sum(CAST(nights AS DECIMAL(38, 9))) AS DOUBLE) AS s FROM nights WHERE year = 2025 GROUP BY region, month))"""

QUERIES["seasonal_profile"] = f"SELECT * FROM {_PROFILE}"

QUERIES["seasonal_profile_wide"] = "SELECT region, " + ", ".join(
    f"max(CASE WHEN month = {m} THEN share_pct END) AS m{m:02d}" for m in range(1, 13)
) + f" FROM {_PROFILE} GROUP BY region"

_BASE_INDEX = f"""(SELECT y.region, y.year, y.s AS nights, {_r(_div("100 * y.s", "b.s"), 1)} AS "index"
FROM (SELECT region, year, CAST(sum(CAST(nights AS DECIMAL(38, 9))) AS DOUBLE) AS s FROM nights WHERE year BETWEEN 2019 AND 2025 GROUP BY region, year) y
LEFT JOIN (SELECT region, CAST(sum(CAST(nights AS DECIMAL(38, 9))) AS DOUBLE) AS s FROM nights WHERE year = 2019 GROUP BY region) b ON b.region = y.region)"""

QUERIES["base_year_index"] = f"SELECT * FROM {_BASE_INDEX}"

QUERIES["nights_crosstab"] = f"""
SELECT region, max(CASE WHEN year = 2020 THEN "index" END) AS index_2020,
       max(CASE WHEN year = 2023 THEN "index" END) AS index_2023,
       max(CASE WHEN year = 2025 THEN "index" END) AS index_2025
FROM {_BASE_INDEX} GROUP BY region ORDER BY index_2025 DESC NULLS LAST, region"""


def _sum_if(cond: str, col: str = "nights") -> str:
    """Exact conditional sum (decimal), as the analyses compute it."""
    return f"CAST(sum(CAST(CASE WHEN {cond} THEN {col} END AS DECIMAL(38, 9))) AS DOUBLE)"


QUERIES["peak_vs_rest_growth"] = f"""
SELECT region,
  {_r("100 * (" + _div(_sum_if("year = 2025 AND month BETWEEN 6 AND 9"), _sum_if("year = 2019 AND month BETWEEN 6 AND 9")) + " - 1)", 1)} AS peak_growth_pct,
  {_r("100 * (" + _div(_sum_if("year = 2025 AND month NOT BETWEEN 6 AND 9"), _sum_if("year = 2019 AND month NOT BETWEEN 6 AND 9")) + " - 1)", 1)} AS rest_growth_pct
FROM nights WHERE year IN (2019, 2025) GROUP BY region"""

QUERIES["value_volume_index"] = f"""
WITH y AS (SELECT region, year, CAST(sum(CAST(tourists AS DECIMAL(38, 9))) AS DOUBLE) AS tourists, CAST(sum(CAST(spend_meur AS DECIMAL(38, 9))) AS DOUBLE) AS spend_meur,
                  {_div("1e6 * CAST(sum(CAST(spend_meur AS DECIMAL(38, 9))) AS DOUBLE)", "CAST(sum(CAST(tourists AS DECIMAL(38, 9))) AS DOUBLE)")} AS spt
           FROM intl WHERE year BETWEEN 2016 AND 2025 GROUP BY region, year),
     b AS (SELECT region, CAST(sum(CAST(tourists AS DECIMAL(38, 9))) AS DOUBLE) AS bt, CAST(sum(CAST(spend_meur AS DECIMAL(38, 9))) AS DOUBLE) AS bs, {_div("1e6 * CAST(sum(CAST(spend_meur AS DECIMAL(38, 9))) AS DOUBLE)", "CAST(sum(CAST(tourists AS DECIMAL(38, 9))) AS DOUBLE)")} AS bspt
           FROM intl WHERE year = 2019 GROUP BY region)
SELECT y.region, y.year, y.tourists, y.spend_meur, y.spt AS spend_per_tourist_eur,
       {_div("100 * y.tourists", "b.bt")} AS tourists_index, {_div("100 * y.spend_meur", "b.bs")} AS spend_index,
       {_div("100 * y.spt", "b.bspt")} AS spend_per_tourist_index
FROM y LEFT JOIN b ON b.region = y.region"""

_DOM = "market = 'Domestic (Spain)'"
_INT = "market = 'International'"
QUERIES["origin_mix"] = f"""
SELECT region,
  {_r(_div("100 * " + _sum_if(_INT, "overnight_stays"), _sum_if(_DOM, "overnight_stays") + " + " + _sum_if(_INT, "overnight_stays")), 1)} AS international_share_pct,
  {_r(_div(_sum_if(_INT, "overnight_stays"), _sum_if(_INT, "travellers")), 2)} AS avg_nights_international,
  {_r(_div(_sum_if(_DOM, "overnight_stays"), _sum_if(_DOM, "travellers")), 2)} AS avg_nights_domestic
FROM conform_hotel WHERE year(date) = 2025 AND market IN ('Domestic (Spain)', 'International')
GROUP BY region ORDER BY international_share_pct DESC NULLS LAST, region"""

QUERIES["monthly_series"] = """
SELECT region, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       max(CASE WHEN market = 'All guests' THEN overnight_stays END) AS nights,
       max(CASE WHEN market = 'International' THEN overnight_stays END) AS nights_intl
FROM conform_hotel WHERE date >= DATE '2015-01-01' GROUP BY ALL"""

QUERIES["yearly_intl"] = """
SELECT region, year, CAST(sum(CAST(tourists AS DECIMAL(38, 9))) AS DOUBLE) AS tourists, CAST(sum(CAST(spend_meur AS DECIMAL(38, 9))) AS DOUBLE) AS spend_meur, count(*) AS months
FROM intl GROUP BY region, year"""

_KPI = f"""(
WITH h AS (
  SELECT region,
    {_sum_if("year = 2025 AND market = 'All guests'", "overnight_stays")} AS nights,
    {_sum_if("year = 2019 AND market = 'All guests'", "overnight_stays")} AS nights_b,
    {_sum_if("year = 2025 AND market = 'All guests' AND month(date) BETWEEN 6 AND 9", "overnight_stays")} AS peak,
    {_sum_if("year = 2025 AND market = 'International'", "overnight_stays")} AS intl_nights
  FROM (SELECT *, year(date) AS year FROM conform_hotel) GROUP BY region),
i AS (
  SELECT region, {_sum_if("year = 2025", "tourists")} AS t, {_sum_if("year = 2019", "tourists")} AS tb,
         {_sum_if("year = 2025", "spend_meur")} AS s, {_sum_if("year = 2019", "spend_meur")} AS sb
  FROM intl GROUP BY region),
r AS (SELECT region FROM conform_hotel UNION SELECT region FROM conform_international)
SELECT r.region, h.nights, 100 * ({_div("h.nights", "h.nights_b")} - 1) AS nights_growth_pct,
  {_div("100 * h.nights", "(SELECT nights FROM h WHERE region = 'National total')")} AS national_share_pct,
  i.t AS tourists, 100 * ({_div("i.t", "i.tb")} - 1) AS tourists_growth_pct,
  i.s AS spend_meur, 100 * ({_div("i.s", "i.sb")} - 1) AS spend_growth_pct,
  {_div("1e6 * i.s", "i.t")} AS spend_per_tourist_eur,
  100 * ({_div(_div("1e6 * i.s", "i.t"), _div("1e6 * i.sb", "i.tb"))} - 1) AS spend_per_tourist_growth_pct,
  {_div("100 * h.peak", "h.nights")} AS peak_share_pct, {_div("100 * h.intl_nights", "h.nights")} AS intl_share_pct
FROM r LEFT JOIN h ON h.region = r.region LEFT JOIN i ON i.region = r.region)"""

QUERIES["kpi_summary"] = f"SELECT * FROM {_KPI}"

QUERIES["region_scorecard"] = f"""
SELECT region, CAST(row_number() OVER (ORDER BY nights DESC NULLS LAST, encode(region)) AS INTEGER) AS rank,
       nights, nights_growth_pct, tourists, spend_meur / 1e3 AS spend_bn_eur, spend_per_tourist_eur, peak_share_pct
FROM {_KPI} ORDER BY rank"""

_HV_N = "(SELECT * FROM hotel_view WHERE market = 'All guests')"

QUERIES["measure_nights_guests"] = f"""
SELECT region, date, sum(overnight_stays) AS hotel_nights, sum(travellers) AS hotel_guests,
       {_div("sum(overnight_stays)", "sum(travellers)")} AS avg_nights_per_guest
FROM {_HV_N} GROUP BY region, date"""

QUERIES["measure_international_share"] = f"""
SELECT region, year, {_sum_if("market = 'All guests'", "overnight_stays")} AS hotel_nights,
       {_sum_if("market = 'International'", "overnight_stays")} AS international_nights,
       {_div(_sum_if("market = 'International'", "overnight_stays"), _sum_if("market = 'All guests'", "overnight_stays"))} AS international_share
FROM hotel_view GROUP BY region, year"""

QUERIES["measure_growth_vs_base"] = f"""
SELECT y.region, y.year, y.hotel_nights, b.nights_base, {_div("y.hotel_nights", "b.nights_base")} - 1 AS growth_vs_base
FROM (SELECT region, year, {_sum_if("market = 'All guests'", "overnight_stays")} AS hotel_nights
      FROM hotel_view GROUP BY region, year) y
LEFT JOIN (SELECT region, sum(overnight_stays) AS nights_base FROM {_HV_N} WHERE year = 2019 GROUP BY region) b
  ON b.region = y.region"""

QUERIES["measure_yoy_calendar"] = f"""
WITH m AS (SELECT region, date, sum(overnight_stays) AS cur FROM {_HV_N} GROUP BY region, date),
p AS (SELECT m.region, CAST(year(m.date) AS INTEGER) AS year, sum(m.cur) AS hotel_nights, sum(q.cur) AS nights_py
      FROM m LEFT JOIN m q ON q.region = m.region AND q.date = m.date - INTERVAL 12 MONTH
      GROUP BY m.region, year(m.date)),
c AS (SELECT DISTINCT region, year FROM hotel_view)
SELECT c.region, c.year, p.hotel_nights, p.nights_py, {_div("p.hotel_nights - p.nights_py", "p.nights_py")} AS yoy
FROM c LEFT JOIN p ON p.region = c.region AND p.year = c.year"""

_YEAR_N = f"""(SELECT region, date, year, season, s,
   sum(s) OVER (PARTITION BY region, year) AS year_nights
 FROM (SELECT region, date, year, season, sum(overnight_stays) AS s FROM {_HV_N} GROUP BY region, date, year, season))"""

QUERIES["measure_peak_share"] = f"""
SELECT region, date, year_nights, CASE WHEN season = 'Peak (Jun-Sep)' THEN {_div("s", "year_nights")} END AS peak_share
FROM {_YEAR_N}"""

QUERIES["measure_share_of_year"] = f"SELECT region, date, {_div('s', 'year_nights')} AS share_of_year FROM {_YEAR_N}"

QUERIES["measure_intl_spend"] = f"""
SELECT region, year, sum(tourists) AS intl_tourists, sum(spend_meur) AS intl_spend_meur,
       {_div("1e6 * sum(spend_meur)", "sum(tourists)")} AS spend_per_tourist_eur
FROM intl_view GROUP BY region, year"""

QUERIES["measure_share_of_national"] = f"""
WITH m AS (SELECT region, date, sum(overnight_stays) AS s FROM {_HV_N} GROUP BY region, date)
SELECT m.region, m.date, n.s AS national_nights, {_div("m.s", "n.s")} AS share_of_national
FROM m LEFT JOIN m n ON n.date = m.date AND n.region = 'National total'"""

QUERIES["coverage"] = """
WITH f AS (SELECT 'fact_hotel' AS table_name, date FROM conform_hotel
           UNION ALL SELECT 'fact_international', date FROM conform_international),
y AS (SELECT table_name, CAST(year(date) AS INTEGER) AS year, count(DISTINCT date) AS months,
             row_number() OVER (PARTITION BY table_name ORDER BY year(date) DESC) AS newest
      FROM f GROUP BY table_name, year(date)),
t AS (SELECT table_name, min(date) AS first_date, max(date) AS last_date, count(*) AS rows FROM f GROUP BY table_name)
SELECT y.table_name, y.year, y.months, t.first_date, t.last_date, t.rows
FROM y JOIN t USING (table_name) WHERE y.newest <= 4"""

QUERIES["complete_years"] = """
SELECT region, CAST(year(date) AS INTEGER) AS year, count(*) AS rows, count(*) = 12 AS complete,
       count(*) = 12 AND year(date) NOT IN (2020, 2021) AS selectable
FROM conform_hotel WHERE market = 'All guests' GROUP BY region, year(date) ORDER BY region, year DESC"""

QUERIES["null_profile"] = """
SELECT * FROM (
  SELECT 'fact_hotel' AS table_name, 'travellers' AS column_name, count(*) FILTER (WHERE travellers IS NULL) AS nulls FROM conform_hotel
  UNION ALL SELECT 'fact_hotel', 'overnight_stays', count(*) FILTER (WHERE overnight_stays IS NULL) FROM conform_hotel
  UNION ALL SELECT 'fact_international', 'tourists', count(*) FILTER (WHERE tourists IS NULL) FROM conform_international
  UNION ALL SELECT 'fact_international', 'spend_meur', count(*) FILTER (WHERE spend_meur IS NULL) FROM conform_international
  UNION ALL SELECT 'fact_international', 'spend_per_tourist_eur', count(*) FILTER (WHERE spend_per_tourist_eur IS NULL) FROM conform_international
  UNION ALL SELECT 'fact_international', 'spend_per_day_eur', count(*) FILTER (WHERE spend_per_day_eur IS NULL) FROM conform_international
  UNION ALL SELECT 'fact_international', 'avg_stay_days', count(*) FILTER (WHERE avg_stay_days IS NULL) FROM conform_international
) WHERE nulls > 0"""

QUERIES["reconcile_parts"] = f"""
WITH c AS (
  SELECT region, date, max(CASE WHEN market = 'All guests' THEN overnight_stays END) AS total,
         max(CASE WHEN {_DOM} THEN overnight_stays END) AS dom, max(CASE WHEN {_INT} THEN overnight_stays END) AS intl
  FROM conform_hotel GROUP BY region, date HAVING count(*) FILTER (WHERE market = 'All guests') > 0)
SELECT region, date, {_div("abs(dom + intl - total)", "total")} AS gap,
       max({_div("abs(dom + intl - total)", "total")}) OVER (PARTITION BY region) AS max_gap_region
FROM c"""

QUERIES["yoy_all_months"] = f"""
WITH b AS (SELECT region, market, date, overnight_stays AS nights,
                  lag(overnight_stays, 12) OVER (PARTITION BY region, market ORDER BY date) AS pos_prev
           FROM conform_hotel)
SELECT b.region, b.market, b.date, b.nights,
       ({_div("b.nights", "b.pos_prev")} - 1) * 100 AS yoy_positional_pct,
       ({_div("b.nights", "p.nights")} - 1) * 100 AS yoy_calendar_pct
FROM b LEFT JOIN b p ON p.region = b.region AND p.market = b.market AND p.date = b.date - INTERVAL 12 MONTH"""

_REGULAR = """(
  SELECT g.region, g.market, g.date, c.overnight_stays AS value, c.date IS NOT NULL AS present
  FROM (SELECT region, market, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH)) AS DATE) AS date
        FROM conform_hotel GROUP BY region, market) g
  LEFT JOIN conform_hotel c ON c.region = g.region AND c.market = g.market AND c.date = g.date)"""

QUERIES["regularize_monthly"] = f"SELECT * FROM {_REGULAR}"

_SPLIT = f"""(
  SELECT region, market, date, value, CASE WHEN value > 0 THEN ln(value) END AS log_value,
         CASE WHEN row_number() OVER (PARTITION BY region, market ORDER BY date DESC) <= 12 THEN 'test' ELSE 'train' END AS role
  FROM {_REGULAR} WHERE date >= DATE '2022-04-01')"""

QUERIES["holdout_split"] = f"SELECT * FROM {_SPLIT}"

QUERIES["seasonal_naive_forecast"] = f"""
WITH s AS {_SPLIT}
SELECT t.region, t.market, t.date, t.value AS actual, exp(p.log_value) AS forecast
FROM s t LEFT JOIN s p ON p.region = t.region AND p.market = t.market
  AND p.date = t.date - INTERVAL 12 MONTH AND p.role = 'train' AND p.log_value IS NOT NULL
WHERE t.role = 'test'"""

# The streams' final state equals the batch results over the whole tables.
QUERIES["stream_hotel_observations"] = QUERIES["parse_hotel_export"]
QUERIES["stream_delivery_validation"] = QUERIES["validate_deliveries"]
QUERIES["refresh_star_incremental"] = """
SELECT d.date_key, r.region_key,
       CAST(CASE c.market WHEN 'All guests' THEN 1 WHEN 'Domestic (Spain)' THEN 2 ELSE 3 END AS INTEGER) AS market_key,
       c.travellers, c.overnight_stays
FROM conform_hotel c JOIN dim_date d ON d.date = c.date JOIN dim_region r ON r.region = c.region"""

QUERIES["province_breakdown"] = f"""
WITH p AS (
  SELECT m.region, o.province, CAST(year(o.date) AS INTEGER) AS year, sum(coalesce(o.value, 0)) AS nights,
         sum(CASE WHEN month(o.date) BETWEEN 6 AND 9 THEN coalesce(o.value, 0) END) AS peak
  FROM obs_hotel o JOIN region_map m ON m.label = coalesce(o.region, 'Total Nacional')
  WHERE o.well_formed AND o.province IS NOT NULL AND o.metric = 'Pernoctaciones' AND o.residence IS NULL
    AND o.freq = 'month' AND o.date IS NOT NULL
  GROUP BY ALL),
w AS (SELECT region, year, sum(nights) AS nights FROM nights GROUP BY region, year)
SELECT p.region, p.province, p.year, p.nights, {_div("100 * p.peak", "p.nights")} AS peak_share_pct,
       {_div("100 * p.nights", "w.nights")} AS share_of_region_pct, 100 * ({_div("p.nights", "b.nights")} - 1) AS growth_pct
FROM p LEFT JOIN w ON w.region = p.region AND w.year = p.year
LEFT JOIN p b ON b.region = p.region AND b.province = p.province AND b.year = 2019"""

QUERIES["year_pair_comparison"] = f"""
WITH panel AS (
  SELECT region, date, max(nights) AS nights, max(tourists) AS tourists, max(spend_meur) AS spend FROM (
    SELECT region, date, nights, NULL AS tourists, NULL AS spend_meur FROM nights
    UNION ALL SELECT region, date, NULL, tourists, spend_meur FROM conform_international) GROUP BY region, date),
offered AS (SELECT region, year FROM nights WHERE year NOT IN (2020, 2021) GROUP BY region, year HAVING count(*) = 12),
s AS (
  SELECT p.region, o.year, t.season, sum(p.nights) AS n, sum(p.tourists) AS t, sum(p.spend) AS s
  FROM panel p JOIN offered o ON o.region = p.region AND o.year = year(p.date) JOIN dim_date d ON d.date = p.date
  JOIN (SELECT DISTINCT season FROM dim_date UNION ALL SELECT 'All year') t ON t.season IN (d.season, 'All year')
  GROUP BY ALL)
SELECT a.region, a.year AS base_year, b.year, a.season, a.n AS nights_base, b.n AS nights,
       100 * ({_div("b.n", "a.n")} - 1) AS nights_growth_pct, 100 * ({_div("b.t", "a.t")} - 1) AS tourists_growth_pct,
       100 * ({_div("b.s", "a.s")} - 1) AS spend_growth_pct
FROM s a JOIN s b ON b.region = a.region AND b.season = a.season AND a.year < b.year"""

QUERIES["reconcile_published_totals"] = f"""
WITH o AS (
  SELECT 'tourists' AS measure, region, data_type, freq, date, value FROM obs_arrivals WHERE well_formed
  UNION ALL SELECT 'spend_meur', region, data_type, freq, date, value FROM obs_spend
  WHERE well_formed AND metric = 'Gasto total'),
t AS (
  SELECT o.measure, m.region, o.freq, o.date, avg(o.value) AS published FROM o JOIN region_map m ON m.label = o.region
  WHERE o.data_type = 'Dato base' AND o.freq IN ('quarter', 'year') AND o.value IS NOT NULL GROUP BY ALL),
v AS (
  SELECT 'tourists' AS measure, region, date, tourists AS value FROM conform_international
  UNION ALL SELECT 'spend_meur', region, date, spend_meur FROM conform_international),
s AS (
  SELECT t.measure, t.region, t.freq, t.date, t.published, count(v.value) AS months, sum(v.value) AS months_sum
  FROM t LEFT JOIN v ON v.measure = t.measure AND v.region = t.region AND CAST(date_trunc(t.freq, v.date) AS DATE) = t.date
  GROUP BY ALL)
SELECT *, CASE WHEN months = CASE freq WHEN 'year' THEN 12 ELSE 3 END
               THEN {_div("abs(months_sum - published)", "published")} END AS gap FROM s"""

# The same tables as PRELUDE makes, from the oldest complete landing of every file.
_FIRST = PRELUDE.replace("received_at DESC, delivery_id DESC", "received_at, delivery_id")


def _figures(prelude: str) -> str:
    """Every measure of both facts, one figure a row."""
    parts = [f"SELECT '{m}' AS measure, region, market, date, {m} AS v FROM conform_hotel"
             for m in ("travellers", "overnight_stays")]
    parts += [f"SELECT '{m}', region, 'International', date, {m} FROM conform_international" for m in
              ("tourists", "spend_meur", "spend_per_tourist_eur", "spend_per_day_eur", "avg_stay_days")]
    return f"({prelude} {' UNION ALL '.join(parts)})"


QUERIES["fact_revisions"] = f"""
SELECT * FROM (
  SELECT coalesce(a.measure, b.measure) AS measure, coalesce(a.region, b.region) AS region,
         coalesce(a.market, b.market) AS market, coalesce(a.date, b.date) AS date,
         a.v AS first_value, b.v AS current_value, 100 * ({_div("b.v", "a.v")} - 1) AS change_pct
  FROM {_figures(_FIRST)} a FULL JOIN {_figures("")} b
    ON a.measure = b.measure AND a.region = b.region AND a.market = b.market AND a.date = b.date)
WHERE (first_value IS NULL) <> (current_value IS NULL)
   OR abs(first_value - current_value) > 1e-9 * greatest(abs(first_value), abs(current_value))"""

QUERIES["measure_under_filters_grains"] = f"""
WITH cells AS (
  SELECT d.date, d.year, g.grain, f.filters,
         CASE g.grain WHEN 'year' THEN 'all' WHEN 'season' THEN d.season ELSE d.month_name END AS member
  FROM dim_date d, (VALUES ('year'), ('season'), ('month')) g(grain),
       (VALUES ('none'), ('region'), ('months'), ('both')) f(filters)
  WHERE f.filters IN ('none', 'region') OR d.month BETWEEN 5 AND 8),
hm AS (
  SELECT region, date, month(date) AS month, max(CASE WHEN market = 'All guests' THEN overnight_stays END) AS n,
         max(CASE WHEN market = 'All guests' THEN travellers END) AS g,
         max(CASE WHEN market = 'International' THEN overnight_stays END) AS i
  FROM conform_hotel GROUP BY region, date),
h AS (SELECT c.grain, c.filters, m.region, c.year, c.member, sum(n) AS n, sum(g) AS g, sum(i) AS i
      FROM hm m JOIN cells c ON c.date = m.date GROUP BY ALL),
t AS (SELECT c.grain, c.filters, m.region, c.year, c.member, sum(tourists) AS t, sum(spend_meur) AS s
      FROM conform_international m JOIN cells c ON c.date = m.date GROUP BY ALL),
py AS (SELECT c.grain, c.filters, m.region, c.year, c.member, sum(n) AS py
       FROM hm m JOIN cells c ON m.date = c.date - INTERVAL 12 MONTH GROUP BY ALL),
pk AS (SELECT c.grain, c.filters, m.region, c.year, CASE c.grain WHEN 'month' THEN c.member END AS member, sum(n) AS pk
       FROM hm m JOIN cells c ON c.date = m.date WHERE m.month BETWEEN 6 AND 9 GROUP BY ALL),
yn AS (SELECT region, CAST(year(date) AS INTEGER) AS year, sum(n) AS yn FROM hm GROUP BY ALL),
k AS (SELECT grain, filters, region, year, member FROM h UNION SELECT grain, filters, region, year, member FROM t)
SELECT k.grain, k.filters, k.region, k.year, k.member, h.n AS hotel_nights, h.g AS hotel_guests,
       {_div("h.n", "h.g")} AS avg_nights_per_guest, {_div("h.i", "h.n")} AS international_share,
       b.n AS nights_base, {_div("h.n", "b.n")} - 1 AS growth_vs_base, py.py AS nights_py, {_div("h.n - py.py", "py.py")} AS yoy,
       {_div("pk.pk", "yn.yn")} AS peak_share, {_div("h.n", "yn.yn")} AS share_of_year,
       t.t AS intl_tourists, t.s AS intl_spend_meur, {_div("1e6 * t.s", "t.t")} AS spend_per_tourist_eur,
       {_div("h.n", "nat.n")} AS share_of_national
FROM k LEFT JOIN h USING (grain, filters, region, year, member) LEFT JOIN t USING (grain, filters, region, year, member)
LEFT JOIN py USING (grain, filters, region, year, member)
LEFT JOIN h b ON b.grain = k.grain AND b.filters = k.filters AND b.region = k.region AND b.member = k.member AND b.year = 2019
LEFT JOIN pk ON pk.grain = k.grain AND pk.filters = k.filters AND pk.region = k.region AND pk.year = k.year
            AND (k.grain <> 'month' OR pk.member = k.member)
LEFT JOIN yn ON yn.region = k.region AND yn.year = k.year
LEFT JOIN h nat ON nat.grain = k.grain AND nat.filters = k.filters AND nat.region = 'National total'
               AND nat.year = k.year AND nat.member = k.member
WHERE k.filters IN ('none', 'months') OR k.region = 'Sierra Alta'"""
