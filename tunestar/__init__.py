"""tunestar: a Spark-native warehouse for music-streaming activity logs.

It loads raw JSON app logs and a song catalog into typed staging tables,
builds a star schema (time, artists, songs, users and the songplays fact),
checks it, and answers questions about songs, artists, listeners and time.
Every step is a DataFrame plan, so the same code runs on a laptop or on a
cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
