"""Stream ingest of the two message topics and the stream-fed reports."""
