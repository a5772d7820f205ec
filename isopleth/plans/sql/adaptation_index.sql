SELECT iso3 AS iso_code,
    max(score) FILTER (member_path = 'resources/gain/gain.csv') AS gain,
    max(score) FILTER (member_path = 'resources/vulnerability/vulnerability.csv') AS vulnerability,
    max(score) FILTER (member_path = 'resources/vulnerability/water.csv') AS water,
    max(score) FILTER (member_path = 'resources/vulnerability/food.csv') AS food,
    max(score) FILTER (member_path = 'resources/vulnerability/health.csv') AS health,
    max(score) FILTER (member_path = 'resources/vulnerability/ecosystems.csv') AS ecosystems,
    max(score) FILTER (member_path = 'resources/vulnerability/infrastructure.csv')
        AS infrastructure,
    max(score) FILTER (member_path = 'resources/vulnerability/habitat.csv') AS habitat,
    max(score) FILTER (member_path = 'resources/readiness/readiness.csv') AS readiness,
    max(score) FILTER (member_path = 'resources/readiness/economic.csv') AS economic,
    max(score) FILTER (member_path = 'resources/readiness/governance.csv') AS governance
FROM scores GROUP BY iso3 HAVING bool_or(member_path = 'resources/gain/gain.csv')
