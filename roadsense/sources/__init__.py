"""Reading report tables and landed report files, typed ingest, alert sinks."""
