SELECT seq, year, iso AS iso_code, subject_code AS indicator, subject_descriptor AS indicator_name,
    units, scale, value, signed_value
FROM outlook_cells
