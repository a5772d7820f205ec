SELECT timezone('UTC', date_trunc('week', timezone('UTC', fetched_at))::TIMESTAMP) AS week_start,
    db_code, indicator, count(*) AS cells, count(*) FILTER (value IS NULL) AS empty_cells,
    max(year) FILTER (value IS NOT NULL) AS newest_year
FROM fetches GROUP BY 1, 2, 3
