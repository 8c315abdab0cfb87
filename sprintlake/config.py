"""Business settings of the sprint-reporting model.

The values below are the rules the reporting model was defined with; they are
kept as settings so another project (another prefix, another cutoff) can reuse
the same code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    # Ticket-side sprint labels carry this project prefix; calendar labels do not.
    sprint_prefix: str = "DDE "
    # Daily reporting cutoff: updates up to this wall-clock time on the day after
    # a sprint's last day still count toward that sprint.
    cutoff_hour: int = 13
    cutoff_minute: int = 30
    cutoff_second: int = 1
    # Sentinel values that replace NULL in the typed ticket table.
    undefined: str = "Undefined"
    sentinel_date: dt.date = dt.date(1900, 1, 1)
    # Calendar folding: special weeks that are relabelled into the last iteration.
    extended_label: str = "Extended"
    planning_label: str = "Planning Week"
    last_iteration: str = "Iteration 5"
    increment_width: int = 2
    # Status rules of the wide reporting table.
    done_status: str = "Done"
    kept_statuses: tuple = ("Done", "TO DO")
    other_status: str = "In Progress"
    excluded_statuses: tuple = ("Backlog", "Cancelled")
    # The statuses a well-formed export may carry.
    known_statuses: tuple = ("Backlog", "TO DO", "In Progress", "In Review", "Testing", "Done", "Cancelled")
    # Reporting date used for active and current flags.
    as_of: dt.date = dt.date(2025, 6, 16)

    @property
    def sentinel_ts(self) -> dt.datetime:
        return dt.datetime.combine(self.sentinel_date, dt.time())


DEFAULTS = Settings()
