"""tabwright: table profiling, cleaning, encoding and loan-portfolio analytics on Spark.

Every operator is a DataFrame -> DataFrame (or Column -> Column) transformation built
from Spark's own functions, so Catalyst can prune, push down and fuse the work.

Layout:
    functions/   scalar Column helpers (parsing, arithmetic, formatting)
    operators/   generic table operators (profiles, quantiles, cleaning, encoding, indexing)
    sources/     file and JDBC readers and writers
    plans/       the domain jobs (loan preparation, permits, fares, flights, trips, titles, movies)
    streaming/   the incremental and streaming forms of the loan and trip jobs
"""

__version__ = "0.1.0"
