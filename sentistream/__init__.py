"""sentistream: incremental text classification and clustering on Spark.

Labelled text arrives as JSON batches (from a stream or a table). The library
decodes and quarantines them, normalizes and hashes the text into sparse
features, trains naive Bayes, logistic regression, a tanh perceptron and
mini-batch k-means batch by batch, and reports per-batch metrics. Features,
models and metrics are all DataFrames: training is aggregation, scoring is a
join, and the same operators serve static tables and Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
