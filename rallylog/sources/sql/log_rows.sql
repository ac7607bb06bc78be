SELECT * FROM event_rows WHERE origin = 'log'
