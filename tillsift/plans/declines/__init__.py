"""Analyses of false declines: where and when they occur, and what they cost."""
