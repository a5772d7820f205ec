SELECT member_path, iso3 AS iso_code,
    if(isnan(y2020 - y1995), NULL, (y2020 - y1995) / nullif(y1995, 0) * 100) AS change
FROM index_scores
