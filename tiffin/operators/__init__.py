"""Audits, cleaning rules, features and reports, as functions of DataFrames."""
