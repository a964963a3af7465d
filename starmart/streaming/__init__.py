"""The load and the raw audits over a stream of arriving flight records.

Records may arrive in any order and arbitrarily late; none is dropped, so
aggregations keep state for every key (keys are bounded: carriers, airports,
histogram bins, flight dates).  Each query keeps its progress in a checkpoint
folder, so a restart resumes where it stopped without losing or counting a
record twice.
"""
