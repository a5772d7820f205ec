SELECT iso_code, country, year, variable, value
FROM panel
UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (iso_code, country, year))))
