"""Structured Streaming jobs.

Late ratings are always accepted, so there is no watermark and state can never be evicted. State is
therefore kept in ``Store`` tables rather than in the executors' state stores. A handler reduces
each micro-batch to mergeable rows and recomputes only the affected results. The output is
independent of batch boundaries, arrival order and restarts.
"""
