"""Early warning evaluation: risk score performance and the cost of alerting on it."""
