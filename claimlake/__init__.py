"""Load, validate and analyse motor insurance claims on Apache Spark."""
