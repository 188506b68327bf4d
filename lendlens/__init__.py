"""lendlens: loan-book reporting and exchange-rate capture on Apache Spark.

Two independent data sets are handled here:

* a lender's loan book (borrowers, loans, instalment schedules and
  repayments) with its delivery files, integrity checks, arrears and
  portfolio reports;
* a twice-daily capture of USD exchange rates landed as raw provider
  responses, turned into an append-only rate log and rate analytics.

Every job is a plain DataFrame transformation; readers and writers are the
only code that touches storage.
"""

__all__ = ["schemas", "session"]
