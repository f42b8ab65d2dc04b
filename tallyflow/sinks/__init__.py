"""Outputs: folder tables, JDBC tables, search index bulk requests and topics."""
