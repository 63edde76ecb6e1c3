"""Readers for raw inputs: tables, JSON documents and staged CSV files."""
