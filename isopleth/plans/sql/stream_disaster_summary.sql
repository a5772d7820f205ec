SELECT iso_code, disaster_type, count(*) AS events,
    sum(coalesce(total_affected, 0))::BIGINT AS total_affected
FROM current_events WHERE year >= 2020 AND iso_code IS NOT NULL GROUP BY 1, 2
