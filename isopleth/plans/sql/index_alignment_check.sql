WITH base AS (
    SELECT iso3 FROM scores WHERE member_path = 'resources/gain/gain.csv'
),
paths AS (
    SELECT member_path AS own FROM scores
    UNION
    SELECT 'resources/' || unnest(['gain/gain', 'vulnerability/vulnerability',
        'vulnerability/water', 'vulnerability/food', 'vulnerability/health',
        'vulnerability/ecosystems', 'vulnerability/infrastructure', 'vulnerability/habitat',
        'readiness/readiness', 'readiness/economic', 'readiness/governance']) || '.csv'
)
SELECT own AS member_path, count(iso3) AS row_count,
    row_count = (SELECT count(*) FROM base) AS same_length,
    (
        SELECT count(*) FROM base
        WHERE iso3 NOT IN (SELECT iso3 FROM scores WHERE member_path = own)
    ) AS missing_codes,
    count(iso3) FILTER (iso3 NOT IN (FROM base)) AS extra_codes,
    count(iso3) FILTER (score IS NULL) AS empty_scores
FROM paths LEFT JOIN scores ON member_path = own GROUP BY own
