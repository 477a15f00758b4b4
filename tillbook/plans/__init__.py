"""The batch jobs, grouped by subject.

Every job takes a session and its source and returns a DataFrame. Jobs that publish tables also
take ``out_dir``; see ``tillbook.sources.outputs`` for its layout. A ``.sql`` file beside a job states
the same result in plain DuckDB SQL, which the tests hold the job to.
"""
