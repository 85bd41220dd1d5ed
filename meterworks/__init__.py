"""meterworks: usage metering, billing and abuse analytics on Spark.

Every job is a DataFrame plan over whole tables: validate and deduplicate
incoming usage events, aggregate them into billable metrics, price them into
invoices and payment-export steps, detect volume and time-of-day anomalies,
and audit API access and rate limits -- for all customers at once.

Layout:

* ``functions`` -- column expressions shared by the operators (rounding,
  decimal text, JSON property access, id rules, time helpers).
* ``sources``   -- table schemas and readers, raw batch parsing, archive IO.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks per domain.
* ``plans``     -- jobs of ``(spark, folder, ...)`` that read the tables and
  compose operators into one plan per question.
* ``streaming`` -- Structured Streaming versions of the continuous jobs.
"""

__version__ = "0.1.0"
