"""Order feed jobs. Each is a function that takes a SparkSession and the input data directory.

A job returns its result as a DataFrame. Jobs that write also take `work_dir`, which stores their
tables and checkpoints so that a later run can resume. If it is omitted, they use a temporary
directory under `spark.checkpoint.dir` that is deleted when the application exits.

Each module has a `<module>_sql` counterpart that defines the same results in plain DuckDB SQL where
possible. It is the readable reference implementation that the tests compare the jobs against.
"""
