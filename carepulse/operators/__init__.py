"""DataFrame-to-DataFrame jobs built from native Spark operators."""
