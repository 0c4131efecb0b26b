"""Feed ingestion, bulk loads, exports and table maintenance."""
