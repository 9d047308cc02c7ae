"""Generic DataFrame operators not built into Spark, independent of any vendor or warehouse logic."""
