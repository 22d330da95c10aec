"""Readers and writers: landed tables, topics, the metrics store, wire codec."""
