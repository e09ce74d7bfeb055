"""Pipelines and jobs built from the operators."""
