"""Reusable DataFrame transformations that do not publish output. See ``callplan.plans`` for end-to-end jobs."""
