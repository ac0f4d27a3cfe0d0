"""Analytical jobs over the game and pitch tables."""
