SELECT * FROM yearly_events
