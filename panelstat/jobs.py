"""Runnable jobs: each takes a Spark session and a landing folder and returns
its result as a DataFrame.

The first job run on a landing folder ingests it (validation, parsing,
conforming, star schema) into the session's shared work folder
(``spark.checkpoint.dir``); later jobs read those published tables, so the
raw bytes are parsed once per change of the landing zone, not once per report.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from panelstat.config import Params
from panelstat.operators import conform, landings, parse, star
from panelstat.plans import analyses, drivers, forecast, history, measures, quality, release, revisions, serving
from panelstat.plans.warehouse import HOTEL, INTERNATIONAL, TABLES, Warehouse, _BUILT, fingerprint, ingest, warehouse_for
from panelstat.session import work_dir
from panelstat.sources import sinks
from panelstat.sources.raw import LINE_TABLES, read_landing, read_region_map
from panelstat.streaming.landing_stream import LandingState, run_landing_stream

P = Params()
# Months and region that report pages are filtered to.
REPORT_MONTHS = (5, 6, 7, 8)
REPORT_REGION = "Sierra Alta"
# Tables that the landing checks read.
LINES = ("deliveries", *LINE_TABLES.values())
# Session setting with the folder that published star schemas and releases go to.
PUBLISH_SETTING = "panelstat.publishFolder"
# Counts up when the stream keeps its state in another form, so that it starts anew.
STREAM_VERSION = 3


def _wh(spark: SparkSession, data_dir: str, *tables: str, params: Params = P) -> Warehouse:
    """The published tables of a landing folder that holds at least ``tables`` (all by default)."""
    return warehouse_for(spark, data_dir, params, tables or TABLES)


def _hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir, *HOTEL).conform_hotel()


def _intl(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir, *INTERNATIONAL).conform_international()


def _scratch(spark: SparkSession, data_dir: str, name: str) -> str:
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/{name}/{digest}"


# Landing checks -------------------------------------------------------------

def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness, repeats, encoding, header check and currency of every landing."""
    return landings.validation_report(_wh(spark, data_dir, *LINES).landings())


def quarantined_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landings no later job reads (incomplete or with a bad header), with why."""
    return _wh(spark, data_dir, *LINES).table("quarantined_landings")


def current_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current landing of every source file."""
    return _wh(spark, data_dir, *LINES).current_files()


def normalize_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue of value cells: number, status and how many lines hold each."""
    wh = _wh(spark, data_dir, *LINES)
    return parse.number_catalogue([wh.observations(e) for e in ("hotel", "arrivals", "spend")])


def normalize_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue of period codes: frequency, start date and line count."""
    wh = _wh(spark, data_dir, *LINES)
    return parse.period_catalogue([wh.observations(e) for e in ("hotel", "arrivals", "spend")])


def _observations(spark: SparkSession, data_dir: str, export: str) -> DataFrame:
    return _wh(spark, data_dir, "deliveries", LINE_TABLES[export]).observations(export).select(*parse.OBSERVATION_COLUMNS[export])


def parse_hotel_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed hotel observations, one per data line of the current landings."""
    return _observations(spark, data_dir, "hotel")


def parse_arrivals_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed arrivals observations, one per data line of the current landings."""
    return _observations(spark, data_dir, "arrivals")


def parse_spend_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed spend observations, one per data line of the current landings."""
    return _observations(spark, data_dir, "spend")


def rejected_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines that reach no fact, with the first reason."""
    return _wh(spark, data_dir).table("rejected")


# Facts and star ---------------------------------------------------------------

def conform_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel fact at month x published region x guest market."""
    return _hotel(spark, data_dir).select(*conform.HOTEL_FACT_COLUMNS)


def conform_international(spark: SparkSession, data_dir: str) -> DataFrame:
    """International fact at month x published region."""
    return _intl(spark, data_dir).select(*conform.INTL_FACT_COLUMNS)


def build_dim_date(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Calendar dimension of the observed months."""
    return _wh(spark, data_dir, params=params).table("dim_date")


def build_dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region dimension keyed in name (byte) order."""
    return star.build_dim_region(read_region_map(spark, data_dir), spark)


def build_star(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Rebuild and publish the star schema; returns each table's row count. The session
    setting ``panelstat.publishFolder`` names the folder that gets it."""
    key = (data_dir.rstrip("/"), fingerprint(spark, data_dir, params))
    out = spark.conf.get(PUBLISH_SETTING, None) or _scratch(spark, data_dir, "warehouse")
    wh = ingest(spark, data_dir, out, params, inputs=key[1])
    _BUILT[key] = wh.path
    return wh.star_counts()


def hotel_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel fact with calendar, region and market names."""
    return _wh(spark, data_dir, *HOTEL).hotel_view()


def intl_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """International fact with calendar and region names."""
    return _wh(spark, data_dir, *INTERNATIONAL).intl_view()


def region_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both facts side by side per region and month."""
    return analyses.region_month_panel(_hotel(spark, data_dir), _intl(spark, data_dir))


# Analyses -------------------------------------------------------------------

def market_share(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Each region's nights, tourists and national shares in the current year."""
    return analyses.market_share(_hotel(spark, data_dir), _intl(spark, data_dir), params)


def seasonality(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Peak-season share and peak-to-trough ratio per region."""
    return analyses.seasonality(_hotel(spark, data_dir), params)


def recovery_index(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Yearly nights indexed to the first year present in the window."""
    return analyses.recovery_index(_hotel(spark, data_dir), params)


def volume_vs_value(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Tourists, spend and spend per tourist in chosen years."""
    return analyses.volume_vs_value(_intl(spark, data_dir), params)


def guest_mix(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Domestic versus international nights and stay length."""
    return analyses.guest_mix(_hotel(spark, data_dir), params)


def latest_yoy(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Latest six months per region with positional year-on-year change."""
    return analyses.latest_yoy(_hotel(spark, data_dir), params)


def growth_by_month(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Calendar-month growth from the base year to the current year."""
    return analyses.growth_by_month(_hotel(spark, data_dir), params)


def context_table(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Current-year context per region from either fact."""
    return analyses.context_table(_hotel(spark, data_dir), _intl(spark, data_dir), params)


def seasonal_profile(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Each month's share of the region's current-year nights."""
    return analyses.seasonal_profile(_hotel(spark, data_dir), params)


def seasonal_profile_wide(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """The seasonal profile with one column per month."""
    return analyses.seasonal_profile_wide(_hotel(spark, data_dir), params)


def base_year_index(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Yearly nights indexed to a fixed base year."""
    return analyses.base_year_index(_hotel(spark, data_dir), params)


def nights_crosstab(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Base-year indices of chosen years side by side."""
    return analyses.nights_crosstab(_hotel(spark, data_dir), params)


def peak_vs_rest_growth(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Growth of peak-season nights versus the rest of the year."""
    return analyses.peak_vs_rest_growth(_hotel(spark, data_dir), params)


def value_volume_index(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Tourists, spend and spend per tourist indexed to the base year."""
    return analyses.value_volume_index(_intl(spark, data_dir), params)


def origin_mix(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """International share of nights and stay length by origin."""
    return analyses.origin_mix(_hotel(spark, data_dir), params)


def monthly_series(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Serving table of monthly nights per region."""
    return analyses.monthly_series(_hotel(spark, data_dir), params)


def yearly_intl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving table of yearly international totals per region."""
    return analyses.yearly_intl(_intl(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Headline indicators per region with growth on the base year."""
    return analyses.kpi_summary(_hotel(spark, data_dir), _intl(spark, data_dir), params)


def region_scorecard(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """All regions ranked by current-year nights."""
    return analyses.region_scorecard(_hotel(spark, data_dir), _intl(spark, data_dir), spark, params)


def export_dashboard_payload(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Write the per-region serving payload as JSON lines; returns it."""
    hotel, intl = _hotel(spark, data_dir), _intl(spark, data_dir)
    payload = serving.dashboard_payload(analyses.monthly_series(hotel, params), analyses.yearly_intl(intl))
    version = serving.export_payload(payload, _scratch(spark, data_dir, "payload"))
    return spark.read.schema(payload.schema).json(f"{version}/payload")


def province_breakdown(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Nights, peak share, share of the region and growth of every province and year."""
    wh = _wh(spark, data_dir, *HOTEL)
    return analyses.province_breakdown(wh.observations("hotel"), wh.conform_hotel(), read_region_map(spark, data_dir), params)


def year_pair_comparison(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Change between any two complete years of a region, by season."""
    return analyses.year_pair_comparison(region_month_panel(spark, data_dir), complete_years(spark, data_dir, params))


def monthly_release(spark: SparkSession, data_dir: str, params: Params = P, out_dir: str | None = None) -> DataFrame:
    """Publish star schema, answers and dashboard payload together into ``out_dir``, by default
    a folder below that of the setting ``panelstat.publishFolder``; returns row counts."""
    publish = spark.conf.get(PUBLISH_SETTING, None)
    out = out_dir or (f"{publish}/release" if publish else _scratch(spark, data_dir, "release"))
    return release.publish_release(_wh(spark, data_dir, params=params), out, params)


# Measures -------------------------------------------------------------------

def measure_nights_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nights, guests and nights per guest per region and month."""
    return measures.nights_guests(_wh(spark, data_dir, *HOTEL).hotel_view())


def measure_international_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """International share of the all-guests nights per region and year."""
    return measures.international_share(_wh(spark, data_dir, *HOTEL).hotel_view())


def measure_growth_vs_base(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Nights against the base year per region and year."""
    return measures.growth_vs_base(_wh(spark, data_dir, *HOTEL).hotel_view(), params)


def measure_yoy_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nights against the same months a year before, per region and year."""
    return measures.yoy_calendar(_wh(spark, data_dir, *HOTEL).hotel_view())


def measure_peak_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak month nights over the year's nights, at month grain."""
    return measures.peak_share(_wh(spark, data_dir, *HOTEL).hotel_view())


def measure_share_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's share of its region's calendar-year nights."""
    return measures.share_of_year(_wh(spark, data_dir, *HOTEL).hotel_view())


def measure_intl_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tourists, spend and spend per tourist per region and year."""
    return measures.intl_spend(_wh(spark, data_dir, *INTERNATIONAL).intl_view())


def measure_share_of_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's nights over the national total's, per month."""
    return measures.share_of_national(_wh(spark, data_dir, *HOTEL).hotel_view())


def measure_under_filters(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """All fourteen measures per region and month of the current year: a
    report page filtered to one year, where the base-year, share-of-year,
    peak-share and share-of-national measures override that filter."""
    wh = _wh(spark, data_dir)
    return measures.evaluate(wh.hotel_view(), wh.intl_view(), ["region", "year", "month"],
                             {"year": [params.year]}, params=params)


def measure_under_filters_grains(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """All fourteen measures at year, season and month grain, with and without filters on a
    region and on months."""
    wh = _wh(spark, data_dir)
    return measures.evaluate_grains(wh.hotel_view(), wh.intl_view(), wh.table("dim_date"), REPORT_MONTHS, REPORT_REGION, params)


# Quality --------------------------------------------------------------------

def _facts(wh: Warehouse) -> dict[str, DataFrame]:
    return {"fact_hotel": wh.table("fact_hotel"), "fact_international": wh.table("fact_international")}


def coverage(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Span, rows and months per year of each published fact."""
    wh = _wh(spark, data_dir)
    return quality.coverage(_facts(wh), wh.table("dim_date"), params)


def complete_years(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Years with all twelve monthly rows per region."""
    return quality.complete_years(_hotel(spark, data_dir), params)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of both facts."""
    return quality.null_profile(_facts(_wh(spark, data_dir)))


def reconcile_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domestic plus international nights against the all-guests total."""
    return quality.reconcile_parts(_hotel(spark, data_dir))


def reconcile_published_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published quarterly and yearly totals against the sums of their months."""
    wh = _wh(spark, data_dir, *INTERNATIONAL)
    return quality.reconcile_published_totals(
        wh.observations("arrivals"), wh.observations("spend"), wh.conform_international(), read_region_map(spark, data_dir))


def fact_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly figures that changed since the first delivery of their files."""
    return revisions.fact_revisions(_wh(spark, data_dir), read_landing(spark, data_dir))


def fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every monthly figure with the time for which it was valid, written as a
    table; ``history.facts_as_of`` reads both facts back as they stood at any time."""
    found = history.fact_history(_wh(spark, data_dir), read_landing(spark, data_dir))
    path = f"{sinks.new_version(_scratch(spark, data_dir, 'history'))}/figures"
    sinks.write_table(found, path)
    return spark.read.parquet(path)


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, season factor and seasonally adjusted value of every hotel series and month."""
    return drivers.seasonal_adjustment(regularize_monthly(spark, data_dir))


def spend_growth_drivers(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Change in spend since the base year, split into tourists, stay and spend a day."""
    return drivers.spend_growth_drivers(_intl(spark, data_dir), params.base_year)


def yoy_all_months(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Positional and calendar year-on-year change of every row."""
    return quality.yoy_all_months(_hotel(spark, data_dir), params)


# Forecasting ------------------------------------------------------------------

def regularize_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hotel series on a regular monthly grid."""
    return forecast.regularize_monthly(_hotel(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Training and test rows of every series, with log values."""
    return forecast.holdout_split(forecast.regularize_monthly(_hotel(spark, data_dir)), params)


def seasonal_naive_forecast(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Same-month-last-season forecast of every test month."""
    return forecast.seasonal_naive(holdout_split(spark, data_dir, params), params)


def holt_winters_forecast(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Damped Holt-Winters forecasts of every usable series' test months."""
    return forecast.holt_winters(holdout_split(spark, data_dir, params), params)


def forecast_backtest(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Status and percentage errors of both models for every series,
    published as a table."""
    split = holdout_split(spark, data_dir, params)
    split = split.checkpoint()
    scores = forecast.backtest(split, forecast.seasonal_naive(split, params), forecast.holt_winters(split, params), params)
    path = f"{sinks.new_version(_scratch(spark, data_dir, 'backtest'))}/scores"
    sinks.write_table(scores, path)
    return spark.read.parquet(path)


def next_year_outlook(spark: SparkSession, data_dir: str, params: Params = P) -> DataFrame:
    """Nights of every series in the twelve months after it ends, by the model its backtest keeps."""
    regular = forecast.regularize_monthly(_hotel(spark, data_dir))
    return forecast.next_season(regular, forecast_backtest(spark, data_dir, params), params)


# Streaming ------------------------------------------------------------------

def _stream_state(spark: SparkSession, data_dir: str) -> LandingState:
    """The state of the landing folder's one stream, after taking in what has
    landed since it last ran, in this session or another."""
    run = _scratch(spark, data_dir, f"stream{STREAM_VERSION}")
    return run_landing_stream(spark, data_dir, f"{run}/state", f"{run}/checkpoint")


def stream_hotel_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel observations maintained by the landing stream (upsert by file)."""
    return _stream_state(spark, data_dir).observations()


def stream_delivery_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation report maintained by the landing stream."""
    return _stream_state(spark, data_dir).validation()


def refresh_star_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hotel fact maintained cell by cell by the landing stream."""
    return _stream_state(spark, data_dir).fact_hotel()
