"""loanrisk: loan-portfolio and default-risk analytics on Spark.

The package turns raw loan applications and warehouse extracts into linked,
validated tables; computes balances, summaries, default rates and principal
distributions; builds model features; trains and evaluates a class-balanced
random forest; and scores applications and loans in batch or as a stream.

Layout:
  sources/    reading and writing tables, the raw intake and request feeds
  functions/  column expressions (parsers, encoders, labels)
  operators/  DataFrame-in, DataFrame-out building blocks
  plans/      jobs that read a folder of tables, run operators and write results
  streaming/  Structured Streaming versions of the landing, merge and scoring jobs
"""

__version__ = "0.1.0"
