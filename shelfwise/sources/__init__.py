"""Readers for landed feeds, stored tables, document bundles and report grids."""
