"""DataFrame -> DataFrame stages of the order load."""
