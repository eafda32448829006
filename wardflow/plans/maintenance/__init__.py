"""Cohort maintenance: filter, repair and compare versions. Inputs are never modified."""
