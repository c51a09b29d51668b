"""Readers and writers for input datasets, tables, price files, quote responses and topics."""
