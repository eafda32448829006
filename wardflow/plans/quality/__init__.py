"""Data quality: cohort validation rules, validation results and diagnostic audits."""
