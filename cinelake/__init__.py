"""cinelake: film-catalog analytics as Spark DataFrame jobs.

The library cleans, merges and profiles the raw catalog sources (user ratings, critic
reviews, scraped film details, stored film pages and actor credits), mines association
rules, builds and evaluates item-item and content-based recommenders, clusters film
vectors and finds and scores communities in the film co-actor graph.

Every operator is a function from DataFrames to a DataFrame; column names and thresholds
are keyword arguments.  Jobs that read whole source folders live in ``cinelake.plans``.
"""

__version__ = "0.1.0"
