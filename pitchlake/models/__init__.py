"""Models that are trained on earlier seasons, persisted, and then used to score later seasons."""
