"""Incremental jobs over landings as they arrive, built on Structured Streaming.

Each job reads landed files with the file stream source, keeps its progress
in a checkpoint under the shared folder, and handles each micro-batch in
``foreachBatch``: the batch's rows are stored idempotently (partitioned by
batch id, so a replayed batch overwrites itself) and every day or hour the
batch touches is rebuilt in full from everything landed so far. Results
therefore do not depend on how the input is cut into batches.
"""
