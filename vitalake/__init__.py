"""Load, classify, validate and analyse clinical checkup data on Apache Spark."""
