{{csv_event_ingest}}
