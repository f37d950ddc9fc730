"""Sentiment analytics for user comments on Spark.

The package cleans and splits a labelled comment corpus, normalises text,
builds n-gram TF-IDF features, trains and evaluates a three-class
gradient-boosted classifier, scores comments in batch or as a stream, and
reports per video on volume, commenters, sentiment shares, scores, monthly
trends and frequent words.  Every step is a DataFrame transformation, so the
same code runs on a laptop and on a cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
