"""lendspark: a lending data warehouse built as Spark DataFrame jobs.

The package lands customer, origination, disbursement and repayment feeds in
typed staging tables, keeps the latest version of each record, upserts a star
schema (calendar, customer dimension, loan and repayment facts), derives each
loan's balance, status and default flag, checks keys and relationships, and
reports portfolio totals, trends and breakdowns.

Layout:

* ``sources``   -- readers for the typed extracts, text feeds and published tables
* ``functions`` -- column expressions: parsing, date keys, measures, status rules
* ``operators`` -- generic DataFrame operators: latest-per-key, upsert,
  surrogate keys, calendar, constraint checks
* ``plans``     -- the lending jobs composed from the operators
* ``streaming`` -- Structured Streaming versions of the repayment and run jobs
* ``queries``   -- one function per named job, taking ``(spark, folder)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
