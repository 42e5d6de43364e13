"""Stateless Spark SQL expression strings shared by the operators."""
