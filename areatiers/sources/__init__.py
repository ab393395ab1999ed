"""Inputs and stored tables: landed Parquet tables, raw CSV files, stored typed copies."""
