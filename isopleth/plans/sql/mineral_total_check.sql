SELECT workbook_id, sheet, count(*) FILTER (is_line) AS lines,
    coalesce(sum(production_2020) FILTER (is_line), 0)::BIGINT AS summed,
    last(production_2020 ORDER BY seq) FILTER (NOT is_line) AS published,
    coalesce(sum(share_pct) FILTER (is_line AND NOT isnan(share_pct)), 0) AS share_sum,
    CASE
        WHEN published IS NULL THEN 'no_total'
        WHEN summed = published AND abs(share_sum - 100) <= 0.01 THEN 'ok'
        ELSE 'mismatch'
    END AS status
FROM (SELECT *, country IS DISTINCT FROM 'Total' AS is_line FROM minerals)
GROUP BY 1, 2
