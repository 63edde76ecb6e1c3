"""Sinks for job output: dated CSV extracts, versioned tables and shared work folders."""
