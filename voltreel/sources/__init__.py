"""Readers for tables, text files and streaming feeds, all with explicit schemas."""
