"""Models that predict the probability that a call reaches its contact."""
