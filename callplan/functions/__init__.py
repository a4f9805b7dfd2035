"""Column expressions for dates, times, outcomes and scores."""
