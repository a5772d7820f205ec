"""Analyses that supplement the published charts. Each function takes and returns DataFrames."""
