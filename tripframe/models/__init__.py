"""Models trained on the stored routes and quotes."""
