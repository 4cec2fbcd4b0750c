"""Cluster runtime utilities: paths, file sizes, scratch space and configuration."""
