"""Wiring of the operators into the analytics graph, reports and jobs."""
