"""Complete jobs. Each takes a session and a folder of input tables and returns its main result.

Jobs that store something also take ``output_dir``. Without one they write to shared scratch space
that lasts as long as the application. The ``*_sql`` modules restate results in DuckDB's SQL, as an
independent definition for the tests.
"""
