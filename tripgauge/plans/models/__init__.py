"""Models trained on rides before a cutoff and used to predict outcomes after it."""
