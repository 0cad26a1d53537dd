"""Analyses of sales, search interest and run history beyond the standard reports."""
