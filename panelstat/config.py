"""Fixed vocabulary of the statistical exports and the analysis parameters.

The export layouts, label recodes and season definitions below are the values
the published statistics use; they must match the files exactly, so they are
stated here once, as plain text, and every job reads them from here.
"""

from __future__ import annotations

from dataclasses import dataclass

# Header names each export layout must carry (exact text after stripping the
# cell; inner spaces are significant: the spend region column has two).
HOTEL_COLUMNS = {
    "region": "Comunidades y Ciudades Autónomas",
    "province": "Provincias",
    "metric": "Viajeros y pernoctaciones",
    "residence": "Residencia: Nivel 2",
    "period": "Periodo",
    "value": "Total",
}
ARRIVALS_COLUMNS = {
    "region": "Comunidades autónomas",
    "data_type": "Tipo de dato",
    "period": "Periodo",
    "value": "Total",
}
SPEND_COLUMNS = {
    "region": "Comunidades  autónomas",
    "data_type": "Tipo de dato",
    "metric": "Gastos y duración media de los viajes",
    "period": "Periodo",
    "value": "Total",
}
EXPORT_COLUMNS = {
    "hotel": HOTEL_COLUMNS,
    "arrivals": ARRIVALS_COLUMNS,
    "spend": SPEND_COLUMNS,
}

# A blank region cell in the hotel export is the national total; it is read
# as this label before the recode list is applied.
HOTEL_BLANK_REGION_LABEL = "Total Nacional"

# Hotel guest residence -> market; a blank residence means all guests.
ALL_GUESTS = "All guests"
DOMESTIC = "Domestic (Spain)"
INTERNATIONAL = "International"
RESIDENCE_TO_MARKET = {
    "Residentes en España": DOMESTIC,
    "Residentes en el Extranjero": INTERNATIONAL,
}
# Market dimension in key order (1, 2, 3).
MARKETS = [ALL_GUESTS, DOMESTIC, INTERNATIONAL]

# Hotel metric labels -> fact columns.
HOTEL_METRICS = {
    "Viajero": "travellers",
    "Pernoctaciones": "overnight_stays",
}
# Only this data type carries levels; other types are rates or running totals.
BASE_DATA_TYPE = "Dato base"
# Spend metric labels -> fact columns.
SPEND_METRICS = {
    "Gasto total": "spend_meur",
    "Gasto medio por persona": "spend_per_tourist_eur",
    "Gasto medio diario por persona": "spend_per_day_eur",
    "Duración media de los viajes": "avg_stay_days",
}

# Region name of the national total after the recode.
NATIONAL_TOTAL = "National total"

# Calendar attributes.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
SEASON_PEAK = "Peak (Jun-Sep)"
SEASON_SHOULDER = "Shoulder (Apr-May, Oct)"
SEASON_LOW = "Low (Nov-Mar)"
PEAK_MONTHS = (6, 7, 8, 9)
SHOULDER_MONTHS = (4, 5, 10)


@dataclass(frozen=True)
class Params:
    """Analysis parameters; every job takes them explicitly."""

    year: int = 2025
    base_year: int = 2019
    peak_months: tuple[int, ...] = PEAK_MONTHS
    disruption_start: str = "2020-03-01"
    disruption_end: str = "2021-12-01"
    excluded_selection_years: tuple[int, ...] = (2020, 2021)
    recovery_years: tuple[int, int] = (2019, 2025)
    volume_years: tuple[int, ...] = (2019, 2023, 2024, 2025)
    value_index_years: tuple[int, int] = (2016, 2025)
    crosstab_years: tuple[int, ...] = (2020, 2023, 2025)
    latest_months: int = 6
    lag_rows: int = 12
    serving_from: str = "2015-01-01"
    forecast_start: str = "2022-04-01"
    test_months: int = 12
    season_length: int = 12
    min_train_months: int = 24
    coverage_years: int = 4
