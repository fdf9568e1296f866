"""The shop's analytics jobs, grouped by domain.

Every public function takes a Spark session and the input table directory and returns a DataFrame.
Jobs that write tables also take a ``work_dir``: pass the same one again to resume or refresh.
Without it they use a scratch directory that exists for the lifetime of the Spark application.

Where a job's result can be expressed in SQL, a ``..._SQL`` constant next to the job holds a DuckDB
reference query, written for clarity rather than performance. The tests compare the two results.
"""
