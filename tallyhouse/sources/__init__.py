"""Input table readers and fault-tolerant result storage."""
