SELECT * REPLACE (
    CASE location
        WHEN 'China, Hong Kong SAR' THEN 'Hong Kong'
        WHEN 'China, Taiwan Province of China' THEN 'Taiwan'
        WHEN 'China, Macao SAR' THEN 'Macao'
        ELSE location
    END AS location
)
FROM growth
