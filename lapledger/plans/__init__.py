"""Business logic as lazy DataFrame transformations; nothing in this package writes data.

Each module defines DataFrame-to-DataFrame functions, followed by the named queries that
apply them to a directory of raw tables.
"""
