"""Structured Streaming jobs that process files as they arrive in the input directories.

Each job takes a SparkSession, a source, an ``out_dir`` and a ``TriggerConfig``. By default it processes all
available files and returns its stored result. Rerunning a job with the same ``out_dir`` resumes
where it stopped.
"""
