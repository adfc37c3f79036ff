"""Readers for the toolkit's inputs: parquet tables, CSV with inference,
headerless balance-scale lines and sparse ``label index:value`` lines."""
