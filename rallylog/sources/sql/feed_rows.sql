SELECT * FROM event_rows WHERE origin = 'feed'
