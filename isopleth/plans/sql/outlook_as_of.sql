SELECT iso AS iso_code, subject_code AS indicator, year, signed_value
FROM outlook_cells
WHERE year BETWEEN 2018 AND 2022
    AND iso IS NOT NULL AND subject_code IS NOT NULL AND signed_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY iso, subject_code ORDER BY year DESC, seq DESC) = 1
