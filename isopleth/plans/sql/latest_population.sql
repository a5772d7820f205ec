SELECT iso_code, population FROM main_series WHERE population IS NOT NULL
