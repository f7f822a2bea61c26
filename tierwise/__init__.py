"""tierwise: load and analyse instant-win (scratch-off) games and their prize tiers on Spark.

The package turns landed catalog and detail responses into the stored ``games``
and ``prize_tiers`` tables, checks their integrity rules, keeps the fetch
history, and reports remaining prizes and estimated odds. Every job is built
from DataFrame and Spark SQL operations.
"""

__version__ = "0.1.0"
