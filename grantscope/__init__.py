"""Reconcile and audit access to a multi-tenant table catalog with Spark."""

__version__ = "0.1.0"
