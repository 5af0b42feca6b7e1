"""cinelens: a movie-recommendation analytics library on Spark DataFrames.

It reads a rating log, a movie catalog, external id links, a crew file and
tag-relevance scores; cleans and merges the log into current ratings; trains
and evaluates ALS factor models; recommends movies from latent factors or from
users of similar genre taste; and ranks movies by content similarity.  Every
job takes and returns DataFrames, so one run serves any number of users.

Layout:

- ``cinelens.sources``   table readers with fixed schemas, CSV/TSV loaders,
  validated-log and snapshot-table writers.
- ``cinelens.functions`` column expressions (title keys, list parsing,
  seeded digests, similarity scores).
- ``cinelens.operators`` DataFrame-to-DataFrame building blocks.
- ``cinelens.plans``     whole jobs that read a data folder and return a result.
- ``cinelens.streaming`` Structured Streaming versions of the log merge.
"""

__version__ = "0.1.0"
