SELECT yearly_events.*, coalesce(name_short, 'not found') AS country,
    coalesce(continent, 'not found') AS continent
FROM yearly_events LEFT JOIN countries ON iso_code = iso3
