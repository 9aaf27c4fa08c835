"""Readers and writers: tables, edge-list text, profile CSV and generated graphs."""
