"""Models trained on the gold stores."""
