"""Fraud score evaluation and customer fraud network analysis."""
