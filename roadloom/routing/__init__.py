"""Batch routing over a contraction hierarchy that is built and searched region by region."""
