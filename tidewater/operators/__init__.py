"""Relational and ordered operators over DataFrames."""
