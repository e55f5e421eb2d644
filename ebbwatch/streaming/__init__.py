"""Streaming jobs that incrementally update stored tables as files arrive.

These jobs accept arbitrarily late data, so a watermark could never expire their state. State is
therefore kept in the stored tables rather than on the executors: each micro-batch reads the
existing rows for its keys and upserts the new values.

By default, a job processes all available files and then returns the table. Rerunning it with the
same output directory resumes from the checkpoint and processes only new files.
"""
