SELECT seq, geom, iso_code FROM geometries ORDER BY seq OFFSET 1
