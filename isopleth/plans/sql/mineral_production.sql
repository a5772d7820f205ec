SELECT written AS country, unit, prod_2020, share_pct, mineral
FROM producer_lines WHERE for_transition
