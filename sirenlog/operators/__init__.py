"""DataFrame operators shared across jobs.

Each is designed for skewed inputs in which one key holds a third of all rows. Hot keys are reduced
before the shuffle or split across tasks, and rows are never dropped to mitigate skew.
"""
