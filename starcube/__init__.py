"""Clean, load and analyse produce market reports in a star schema on Apache Spark."""
