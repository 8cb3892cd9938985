"""DuckDB reference SQL of the jobs, one file per job."""
