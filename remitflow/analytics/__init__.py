"""Audits and reports on the payment cycle tables, implemented as DataFrame transformations."""
