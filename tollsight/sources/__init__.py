"""Readers and writers: Parquet tables, raw text lines, request files, saved CSV outputs."""
