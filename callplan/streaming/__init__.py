"""Streaming jobs that incrementally update a stored table as input files arrive.

Late data is never dropped, and results do not depend on arrival order, micro-batch boundaries or
restarts. Each job processes all available input and returns the table. Rerun it with the same
``output`` to resume from its checkpoint, or pass a trigger ``interval`` to keep it running.
"""
