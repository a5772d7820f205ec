SELECT seq, iso, subject_code,
    try_cast(
        regexp_extract(
            trim(replace(COLUMNS('^y[0-9]{4}$'), ',', ''), ' '),
            '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'
        ) AS DOUBLE
    )
FROM outlook
