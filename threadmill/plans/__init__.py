"""Jobs: each reads its input tables from a folder, runs the operators and returns
the result as a DataFrame. Functions take ``(spark, tables_dir)`` plus keyword
parameters with the documented defaults."""
