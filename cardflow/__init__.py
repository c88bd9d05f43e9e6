"""cardflow: card-payment analytics on Spark.

One set of DataFrame operators, shared by batch jobs and Structured Streaming
jobs, decodes and cleans card transactions, extracts exchange rates, converts
USD amounts to VND at the latest or the as-of rate, removes repeated
transactions, writes a replay-safe day-partitioned lake, reports on volume and
labelled fraud, and groups transactions into behavioural segments with MLlib.
"""

__version__ = "0.1.0"
