"""Reports on the sales mart and the silver layer: revenue, customers, products, inventory and baskets.

Window functions only run on data pre-aggregated by day, month or load, so their input is bounded by the date range.
"""
