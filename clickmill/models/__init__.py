"""Models trained on archived events, each with an evaluation report."""
