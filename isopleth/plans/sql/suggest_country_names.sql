-- levenshtein counts bytes, so each pair is first spelt with one byte for each of its characters.
WITH pairs AS (
    SELECT plain, iso3, string_split(plain, '') AS a, string_split(lower(name_short), '') AS b,
        list_distinct(a || b) AS letters
    FROM (
        SELECT DISTINCT lower(trim(name, ' ')) AS plain
        FROM mentions ANTI JOIN name_matches USING (name) WHERE source <> 'projections'
    )
    JOIN countries ON abs(length(plain) - length(lower(name_short))) <= 2
),
nearest AS (
    SELECT plain, iso3,
        levenshtein(
            concat(array_to_string([chr(list_position(letters, c)) FOR c IN a IF c <> ''], '')),
            concat(array_to_string([chr(list_position(letters, c)) FOR c IN b IF c <> ''], ''))
        ) AS edits
    FROM pairs QUALIFY edits = min(edits) OVER (PARTITION BY plain)
)
SELECT plain AS name, min(iso3) AS iso_code, min(edits)::INT AS distance, count(*) AS candidates
FROM nearest WHERE edits <= 2 GROUP BY plain
