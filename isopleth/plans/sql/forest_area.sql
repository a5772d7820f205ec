SELECT * FROM shapes LEFT JOIN forests USING (iso_code)
