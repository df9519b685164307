"""End-to-end jobs and reports.  Each public job of (spark, root) reads the
tables of a data set root and returns a DataFrame; the functions they are
built from take DataFrames, so they also run on tables from other sources."""
