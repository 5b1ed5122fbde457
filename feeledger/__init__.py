"""Reconcile fee payments against master data on Spark and publish one report per recipient."""

__version__ = "0.1.0"
