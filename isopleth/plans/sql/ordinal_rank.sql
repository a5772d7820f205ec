SELECT row_number() OVER (ORDER BY total_affected DESC NULLS LAST, record_id, updated_at) AS rank,
    record_id, updated_at, iso_code, total_affected
FROM disasters
