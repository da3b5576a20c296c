"""Structured Streaming jobs: files arrive in a landing folder, results are upserted.

Each job reads its landing folder with `readStream` (a declared schema, a
bounded number of files per micro-batch), and appends every micro-batch to a
`VersionedTable` from `foreachBatch`. The commit carries the batch's name,
so a batch replayed after a restart from the checkpoint is recognised and
skipped: no loss and no duplicates, however the stream is divided.
"""
