"""The stream job, its sinks, and stream runs over landed tables."""
