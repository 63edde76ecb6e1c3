"""Batch jobs that write extracts, staging tables, production tables and the warehouse, plus end-to-end runs."""
