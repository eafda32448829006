"""Descriptive cohort analyses: patient characteristics, outcomes and event timing."""
