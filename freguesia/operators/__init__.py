"""Reusable DataFrame steps: staging, aggregates, ranking, checks, graphs, sampling, evaluation."""
