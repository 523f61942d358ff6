"""Compositions of operators into the project's queries and batch jobs."""
