SELECT name_short AS location, y2022, y2050, change,
    round_even(y2022 / 1000, 0)::BIGINT AS pop_2022, round_even(y2050 / 1000, 0)::BIGINT AS pop_2050
FROM growth JOIN countries ON loc_id = iso_numeric
WHERE variant = 'Medium'
ORDER BY change DESC NULLS LAST, loc_id LIMIT 20
