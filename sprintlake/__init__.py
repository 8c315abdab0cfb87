"""sprintlake: sprint-reporting analytics for issue-tracker exports on Apache Spark.

Weekly ticket exports are merged into a version history, typed and exploded
per sprint, and published as a star schema (developer, sprint-calendar and
ticket dimensions plus an effort fact) with reports on developer effort,
delayed tickets and product status. Every step is a DataFrame transformation
on built-in Spark so that Catalyst plans it and the cluster shares the work.
"""

from sprintlake.config import Settings, DEFAULTS

__all__ = ["Settings", "DEFAULTS"]
