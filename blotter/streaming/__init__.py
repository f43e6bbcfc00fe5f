"""Structured Streaming jobs that keep bronze, silver and gold up to date as rows arrive.

Each function starts a query from a checkpoint and returns it. Without an ``interval``, the query
processes the available data and stops. With one, such as ``"5 minutes"``, it runs until stopped.
"""
