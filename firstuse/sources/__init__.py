"""I/O for source tables, input batches, published outputs and scratch storage."""
