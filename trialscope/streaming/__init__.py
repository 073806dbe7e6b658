"""Structured Streaming versions of the crawl-fed jobs."""
