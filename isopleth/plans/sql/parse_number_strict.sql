SELECT seq, cell,
    CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN try_cast(bare AS DOUBLE) END AS value,
    coalesce(bare, '') <> '' AND value IS NULL AS rejected
FROM (SELECT seq, y2022 AS cell, trim(replace(y2022, ',', ''), ' ') AS bare FROM outlook)
