SELECT loc_id, variant, year, try_cast(trunc(median_age) AS BIGINT) AS median_age FROM projections
