"""The two published views of a cohort: the hourly panel and the model-ready table."""
