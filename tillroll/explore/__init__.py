"""Example queries over the source tables, each demonstrating one relational operation.

They are starting points for ad hoc analysis, and each is named after the operation it demonstrates.
"""
