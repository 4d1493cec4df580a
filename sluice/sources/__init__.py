"""Readers: declared raw-table schemas, wide-column cells, topic message
frames and Avro messages."""
