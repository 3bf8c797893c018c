"""Whole jobs: the feeds' rules, the star schema, the reports and the models."""
