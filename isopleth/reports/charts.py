"""One function per chart. Each takes source tables and returns chart data in display order."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, coalesce, col, lit

from isopleth.functions.columns import get_year_columns
from isopleth.functions.numbers import (
    MILLION,
    THOUSAND,
    cast_integer,
    rescale,
    round_half_even,
    share_of_parts,
)
from isopleth.operators.aggregates import subtotal_rollup
from isopleth.operators.cleaning import (
    nullify_rows,
    drop_missing,
    fill_missing,
    highlight_category,
    recode_values,
    tag_members,
)
from isopleth.operators.countries import (
    NOT_FOUND,
    add_country_attributes,
    filter_countries,
    join_countries,
)
from isopleth.operators.enrich import add_gdp, add_lookups, per_capita
from isopleth.operators.latest import latest_per_group
from isopleth.operators.ranking import (
    ascending,
    descending,
    ordinal_rank,
    sort_missing_last,
    top_k,
)
from isopleth.operators.reshape import pivot_strict, unpivot_measures
from isopleth.sources.adaptation import check_members, get_complete_scores
from isopleth.sources.debt import LOW_RISK, get_latest_debt_ratings
from isopleth.sources.disasters import is_climate_event
from isopleth.sources.geometries import attach_shapes, get_shape_index
from isopleth.sources.income import get_latest_income_levels
from isopleth.sources.indicators import (
    SERIES,
    get_latest_population,
    get_latest_series,
    get_latest_values,
)
from isopleth.sources.minerals import (
    TRANSITION_MINERALS,
    locate_producers,
    get_producer_rows,
)
from isopleth.sources.panel import panel_measures
from isopleth.sources.projections import (
    END_YEAR,
    MAIN_VARIANT,
    START_YEAR,
    compute_projected_change,
)

# Continent names as they appear in the emissions panel.
PANEL_CONTINENTS = (
    "Africa",
    "Asia",
    "Europe",
    "North America",
    "Oceania",
    "South America",
)

# ISO3 codes of the Congo basin countries.
CONGO_BASIN = ("CMR", "CAF", "COD", "COG", "GAB", "GNQ")

# Abbreviations for country names that are too long for bar chart labels.
BAR_LABELS = {
    "Democratic Republic of Congo": "D.R.C",
    "Sao Tome and Principe": "Sao Tome",
    "Central African Republic": "C.A.R",
}


def temperature_change(readings: DataFrame) -> DataFrame:
    """Return the yearly temperature anomalies of each series, in source order."""
    return readings.select("path", "row_no", "year", "temp_change").orderBy(
        "path", "row_no"
    )


def climate_events(
    disasters: DataFrame,
    indicators: DataFrame,
    countries: DataFrame,
    start_year: int = 2020,
    continent: str = "Africa",
    min_percent: float = 1.0,
) -> DataFrame:
    """Return climate event totals that affect at least ``min_percent`` of a country's population.

    Storm rows are excluded from the output but still count towards each country's total.
    """
    events = disasters.where(is_climate_event(start_year))
    totals = subtotal_rollup(
        events, "iso_code", "disaster_type", "total_affected", "events"
    )
    continent_countries = countries.where(col("continent") == continent)
    return (
        join_countries(totals, continent_countries, {"name_short": "country"})
        .transform(per_capita, indicators, percent="total_affected")
        .where(col("total_affected_per_capita") >= min_percent)
        .where(col("disaster_type") != "Storm")
        .orderBy("is_total", "iso_code", "disaster_type")
        .drop("is_total")
    )


def adaptation_ranking(
    index_scores: DataFrame,
    countries: DataFrame,
    income_groups: DataFrame,
    debt_grid: DataFrame,
    indicators: DataFrame,
    strict: bool = False,
    blank: Literal["row", "label"] = "row",
    with_key: bool = False,
) -> DataFrame:
    """Rank countries by adaptation score and label the groups that the chart highlights.

    Rows for countries at low or moderate risk of debt distress are nulled and sorted last, to match
    the published chart; ``blank="label"`` nulls only the rating instead. Misaligned index members
    are logged, or raise an error if ``strict`` is set. ``with_key`` adds ``iso_code``.
    """
    if blank not in ("row", "label"):
        raise ValueError(f"blank must be 'row' or 'label', not {blank!r}")
    check_members(index_scores, strict)
    df = (
        add_lookups(
            get_complete_scores(index_scores, ["gain", "vulnerability", "readiness"]),
            get_latest_population(indicators),
            get_latest_income_levels(income_groups),
            get_latest_debt_ratings(debt_grid, countries),
            grouped=True,
        )
        .transform(add_country_attributes, countries)
        .transform(highlight_category, "income_level", "Low income", "low_income")
        .transform(highlight_category, "continent", "Africa", "africa")
    )
    if blank == "row":
        df = nullify_rows(df, col("debt_distress").isin(*LOW_RISK), spare="iso_code")
    labels = {"High": "High risk of debt distress", **dict.fromkeys(LOW_RISK)}
    labelled_df = recode_values(df, labels, "debt_distress").drop("income_level")
    ranked_df = ordinal_rank(labelled_df, [descending("gain"), ascending("iso_code")])
    return ranked_df.orderBy("rank").select(
        *["iso_code"] * with_key,
        round_half_even("gain", 1).alias("gain"),
        "vulnerability",
        "readiness",
        "population",
        "country",
        "continent",
        "low_income",
        "africa",
        "debt_distress",
        "rank",
        round_half_even(rescale("population", to=MILLION), 2).alias("pop_annotation"),
        round_half_even("vulnerability", 2).alias("pop_vulnerability"),
        round_half_even("readiness", 2).alias("pop_readiness"),
    )


def co2_by_continent(country_panel: DataFrame, start_year: int = 1800) -> DataFrame:
    """Pivot yearly CO2 per capita by continent, using the source's own continent aggregates."""
    emissions = panel_measures(country_panel, "co2_per_capita").where(
        col("year") >= start_year
    )
    column_names = {name: _column_name(name) for name in PANEL_CONTINENTS}
    return pivot_strict(
        emissions, "year", "country", "co2_per_capita", column_names
    ).orderBy("year")


def energy_access(
    indicators: DataFrame, outlook: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return each country's latest access to electricity and clean cooking.

    Rows are enriched with GDP per capita and population.
    """
    latest_df = get_latest_values(indicators, ["cooking", "electricity", "population"])
    return (
        latest_df.where(coalesce("cooking", "electricity").isNotNull())
        .transform(join_countries, countries, grouped=True)
        .transform(add_gdp, outlook, per_capita=True, grouped=True)
        .orderBy("iso_code")
        .select(
            "iso_code",
            "cooking",
            round_half_even("electricity", 2).alias("electricity"),
            col("country").alias("country_name"),
            "continent",
            round_half_even("gdp_per_capita", 2).alias("gdp_per_capita"),
            "population",
            round_half_even(rescale("population", to=MILLION), 2).alias(
                "population_annotation"
            ),
        )
    )


def renewables(
    country_panel: DataFrame, countries: DataFrame, continent: str = "Africa"
) -> DataFrame:
    """Return each country's latest fossil and renewable generation in long format.

    Rows are sorted by renewable share, descending.
    """
    renames = {
        "fossil_electricity": "fossil fuels",
        "renewables_electricity": "renewables",
    }
    latest_df = (
        latest_per_group(
            panel_measures(country_panel, list(renames)),
            ["iso_code", "country"],
            "year",
        )
        .transform(filter_countries, countries, values=[continent])
        .withColumnsRenamed(renames)
        .withColumn("share_renewables", share_of_parts("renewables", "fossil fuels"))
    )
    long_df = unpivot_measures(
        latest_df, ["iso_code", "country", "year", "share_renewables"]
    )
    labelled_df = recode_values(drop_missing(long_df, "value"), BAR_LABELS, "country")
    sort_keys = ["share_renewables", "iso_code", "country", "variable"]
    return sort_missing_last(labelled_df, sort_keys, descend="share_renewables")


def population_growth(
    projections: DataFrame,
    countries: DataFrame,
    variant: str = MAIN_VARIANT,
    top: int = 20,
    start: int = START_YEAR,
    end: int = END_YEAR,
) -> DataFrame:
    """Return the ``top`` countries by projected population growth.

    Populations are reported in thousands and in whole millions.
    """
    growth = compute_projected_change(
        projections.where(col("variant") == variant), countries, start, end
    )
    joined_df = join_countries(
        growth, countries, {"name_short": "location"}, "loc_id", "iso_numeric"
    )
    population_millions = (
        cast_integer(round_half_even(rescale(f"y{year}", THOUSAND, MILLION))).alias(
            f"pop_{year}"
        )
        for year in (start, end)
    )
    top_df = top_k(joined_df, top, [descending("change"), ascending("loc_id")])
    return top_df.select(
        "location", f"y{start}", f"y{end}", "change", *population_millions
    )


def forest_cover(
    geometries: DataFrame,
    indicators: DataFrame,
    countries: DataFrame,
    congo_basin: Collection[str] = CONGO_BASIN,
    continent: str = "Africa",
) -> DataFrame:
    """Join each country's latest forest cover percentage to a continent's geometries."""
    continent_countries = countries.where(col("continent") == continent)
    shape_index = join_countries(
        get_shape_index(geometries), continent_countries, {}, grouped=True
    )
    forest_df = get_latest_series(indicators, SERIES["forest"])
    joined_df = attach_shapes(forest_df, geometries, outline=shape_index, grouped=True)
    map_df = joined_df.select("geom", "iso_code", "country_name", "year", "value")
    return tag_members(map_df, "iso_code", congo_basin, "congo_basin")


def mineral_producers(
    minerals: DataFrame,
    countries: DataFrame,
    names: Sequence[str] = TRANSITION_MINERALS,
    with_key: bool = False,
) -> DataFrame:
    """Return producers of the given minerals with ISO code and continent, in ``names`` order.

    ``with_key`` adds the ``seq`` column.
    """
    output_cols = [
        "country",
        "unit",
        "prod_2020",
        "share_pct",
        "mineral",
        "iso_code",
        "continent",
    ]
    return (
        locate_producers(get_producer_rows(minerals, names), countries)
        .transform(add_country_attributes, countries, {"continent": "continent"})
        .transform(fill_missing, {"iso_code": NOT_FOUND})
        .orderBy(array_position(lit(list(names)), col("mineral")), "seq")
        .select(*["seq"] * with_key, *output_cols)
    )


def legend_headers(df: DataFrame) -> dict[str, str]:
    """Map continent, income group and year column names to their legend labels."""
    headers = {
        _column_name(label): label for label in (*PANEL_CONTINENTS, "Low income")
    }
    return headers | {name: str(year) for name, year in get_year_columns(df).items()}


def _column_name(label: str) -> str:
    return label.lower().replace(" ", "_")
