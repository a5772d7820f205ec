SELECT member_path, iso3 AS iso_code, score FROM scores
