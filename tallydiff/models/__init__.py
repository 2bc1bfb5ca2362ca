"""Models trained on word counts and app metrics."""
