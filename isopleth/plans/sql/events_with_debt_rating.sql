SELECT yearly_events.*, debt_distress FROM yearly_events LEFT JOIN ratings USING (iso_code)
