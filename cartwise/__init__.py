"""cartwise: basket analytics and product suggestions on Spark.

The package turns landed order tables into cleaned baskets, mines
association rules, fits implicit-feedback factorisation models, builds
top-k lookup tables and answers tables of recommendation requests.
Every step is a DataFrame-to-DataFrame function; the ``plans`` package
chains them into jobs that read and write tables.
"""

__version__ = "0.1.0"
