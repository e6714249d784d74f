"""specimatch: windowed cohort matching over clinical laboratory events on Spark.

The library finds patients of configured care units who had both a complete
blood count (CBC) and a microbiology order arrive in the lab during a report
window, renders their results for a report, and publishes the matches as CSV,
an HTML digest and a notification outbox row.  Everything is expressed as lazy
DataFrame plans so that Catalyst and adaptive execution choose the physical
strategy on a cluster.
"""

from specimatch.config import StudyConfig, DEFAULT_CONFIG

__all__ = ["StudyConfig", "DEFAULT_CONFIG"]
