"""Workflow steps that update the tables of a ``Store``.

Each step takes a ``label`` as the idempotency key for its unit of work. Retrying a failed step with
the same label completes the remaining work without repeating what already succeeded.
"""
