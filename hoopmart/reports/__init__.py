"""Reports for dashboards and recurring analyst queries.

Each report transforms DataFrames that use the warehouse's column names, so it runs on either the
star schema tables or the feeds. A matching ``(spark, folder)`` entry point runs it on the feeds.
"""
