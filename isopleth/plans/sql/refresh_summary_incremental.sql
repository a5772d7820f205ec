WITH states AS (
    SELECT *, true AS is_final FROM current_records
    UNION ALL
    SELECT *, false FROM disasters WHERE updated_at < TIMESTAMPTZ '2022-07-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY updated_at DESC) = 1
),
summaries AS (
    SELECT is_final, year, disaster_type, coalesce(iso_code, '0') AS iso_code,
        sum(coalesce(total_affected, 0))::BIGINT AS total_affected, count(*) AS events
    FROM states WHERE year >= 2000 AND disaster_type IN ('Drought', 'Storm', 'Flood')
    GROUP BY 1, 2, 3, 4
)
SELECT year, disaster_type, iso_code, total_affected, events, count(*) = 1 AS changed
FROM summaries GROUP BY 1, 2, 3, 4, 5 HAVING bool_or(is_final)
