"""feedloom: ranked article feeds on Spark.

Loads article catalogues and user ratings, trains a collaborative-filtering
model, ranks each user's hottest unread articles per requested tag, and
interleaves those lists into one feed per request -- for a whole table or
stream of requests at once, with DataFrames, MLlib and Structured Streaming.

Subpackages:

- ``sources``   readers and writers: JSON-lines logs, corpus folders, JDBC.
- ``functions`` column expressions: text cleanup, charset decoding, request
  and payload parsing.
- ``operators`` DataFrame -> DataFrame building blocks: action hygiene, tag
  matching, hot ranking, top-k with exclusion, interleaving, scoring, ALS.
- ``plans``     whole jobs of (spark, table folder) -> DataFrame.
- ``streaming`` the same jobs over Structured Streaming sources.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
