SELECT iso_code, country, year, round_even(co2_per_capita * 100, 0) / 100 AS co2_per_capita
FROM panel
