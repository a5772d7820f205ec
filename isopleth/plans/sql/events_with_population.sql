SELECT yearly_events.*, population FROM yearly_events LEFT JOIN main_series USING (iso_code)
