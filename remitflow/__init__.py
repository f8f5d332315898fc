"""Spark pipelines that pay providers for approved insurance claims and reconcile the payments against a ledger."""

__version__ = "0.1.0"
