SELECT year,
    max(co2_per_capita) FILTER (country = 'Africa') AS africa,
    max(co2_per_capita) FILTER (country = 'Asia') AS asia,
    max(co2_per_capita) FILTER (country = 'Europe') AS europe,
    max(co2_per_capita) FILTER (country = 'North America') AS north_america,
    max(co2_per_capita) FILTER (country = 'Oceania') AS oceania,
    max(co2_per_capita) FILTER (country = 'South America') AS south_america
FROM panel
WHERE year >= 1800
    AND country IN ('Africa', 'Asia', 'Europe', 'North America', 'Oceania', 'South America')
GROUP BY year
