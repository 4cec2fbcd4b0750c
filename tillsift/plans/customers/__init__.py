"""Analyses of customer ordering patterns and behaviour after a decline."""
