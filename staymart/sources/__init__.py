"""Raw sources, the calendar seed, schema contracts and table storage."""
