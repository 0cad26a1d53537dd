"""I/O for CSV files, published tables, the run log and scratch space."""
