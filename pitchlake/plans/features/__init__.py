"""Feature engineering jobs: schedule, weather, sequences and recent form."""
