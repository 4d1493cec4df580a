"""Writers that tolerate replayed batches: files, databases, document indexes
and wide-column cells."""
