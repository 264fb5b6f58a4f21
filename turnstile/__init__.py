"""turnstile: attendance analytics on Spark.

Cleans messy game-attendance, news-article and search-interest feeds; slices
games by year, season, game type, team and venue; summarises attendance over
time and by category; and lines it up month by month against search interest
and news coverage. Everything is a DataFrame transformation, so the same code
runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
