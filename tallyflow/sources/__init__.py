"""Inputs: parquet tables, line files, message topics and text sockets."""
