"""postwatch: windowed analytics over streams and archives of social posts.

The library computes post rates, community activity, posts-per-community
distributions, word frequencies and NSFW shares over time windows, packs them
into tagged JSON metric messages, and reads those messages back into the
tables a dashboard draws from.  Every operator is a lazy
``DataFrame -> DataFrame`` function built from Spark SQL built-ins, so the
same code runs over a Parquet archive in batch and over Structured Streaming
sources.
"""

from postwatch.profiles import COARSE, FINE, Profile

__all__ = ["COARSE", "FINE", "Profile"]
