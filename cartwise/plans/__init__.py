"""Jobs and reports: each function reads a folder of tables and returns a DataFrame.

Every function here takes ``(spark, tables_dir)``, reads the tables it needs
from that folder (``<tables_dir>/<name>.parquet``), applies the operators
with the job's parameters and returns the result.  Jobs that write tables
write them to the session's table store (see ``cartwise.sources.store``).
"""
