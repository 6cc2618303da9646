"""Exact business reports on the star schema.

Reports take the fact table as ``orders`` and the dimension as ``products``. Where the measure
allows, lines are pre-aggregated by product before the join to avoid skew from best sellers.
"""
