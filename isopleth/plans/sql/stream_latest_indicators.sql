SELECT * FROM main_series
