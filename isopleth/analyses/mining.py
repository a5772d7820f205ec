"""Mineral supply concentration by producing country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, when

from isopleth.functions.numbers import percent_of, total
from isopleth.operators.countries import join_countries
from isopleth.sources.minerals import locate_producers, get_producer_rows


def compute_supply_concentration(
    minerals: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute the top producer, Africa's share and supply concentration for each mineral.

    ``concentration`` is the Herfindahl index: the sum of squared percent shares, up to 10,000.
    """
    producer_rows = get_producer_rows(minerals).where(col("prod_2020") > 0)
    by_country = (
        producer_rows.groupBy("mineral", "unit", "country")
        .agg(F.sum("prod_2020").alias("amount"))
        .transform(locate_producers, countries)
        .groupBy("mineral", "unit", "iso_code")
        .agg(F.sum("amount").alias("amount"))
    )
    amount = col("amount")
    total_production = F.sum("amount")
    africa_production = total(when(col("continent") == "Africa", amount))
    return (
        join_countries(by_country, countries)
        .groupBy("mineral", "unit")
        .agg(
            count("*").alias("producers"),
            total_production.alias("production"),
            min_by("iso_code", struct(-amount, "iso_code")).alias("top_producer"),
            percent_of(F.max(amount), total_production).alias("top_share_pct"),
            percent_of(africa_production, total_production).alias("africa_share_pct"),
            (F.sum(amount**2) / (total_production / 100) ** 2).alias("concentration"),
        )
    )
