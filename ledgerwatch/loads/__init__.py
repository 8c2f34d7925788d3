"""Warehouse loads for each feed: staging, fact tables, history tables and watermarks."""
