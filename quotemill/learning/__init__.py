"""Models trained on warehouse data. Model outputs are stored separately from vendor data."""
