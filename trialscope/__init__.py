"""Spark jobs for clinical-trial registry data.

Operators (``trialscope.operators``) are DataFrame-to-DataFrame steps;
jobs (``trialscope.plans``) read the registry tables from a folder and
return their results; ``trialscope.streaming`` runs the crawl-fed jobs as
Structured Streaming queries.
"""
