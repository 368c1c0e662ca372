"""Cluster monitoring: build time series, rates, dashboard charts and benchmark reports from scraped samples."""
