"""Member churn analytics on Spark: cohorts, features, labels, models and evaluation."""
