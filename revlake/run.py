"""Parameters shared by all tables in a pipeline run."""

import uuid
from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from typing import Any

DAILY_START = time(6, tzinfo=UTC)


@dataclass(frozen=True)
class Run:
    """A pipeline run. Jobs never read the clock: `as_of` is the logical date and `started_at` is the row timestamp."""

    run_id: str
    as_of: date
    started_at: datetime
    attempt: int = 1

    @classmethod
    def start(
        cls,
        as_of: date | None = None,
        run_id: str | None = None,
        started_at: datetime | None = None,
    ) -> "Run":
        """Create a run. By default it starts now, uses its UTC start date as `as_of` and gets a unique ID."""
        started_at = started_at or datetime.now(UTC)
        run_id = run_id or f"manual_{started_at:%Y-%m-%dT%H%M%S}_{uuid.uuid4().hex[:6]}"
        return cls(run_id, as_of or started_at.astimezone(UTC).date(), started_at)

    @classmethod
    def daily(cls, as_of: date) -> "Run":
        """Create the scheduled daily run for `as_of`."""
        return cls(f"daily_{as_of}", as_of, datetime.combine(as_of, DAILY_START))

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata stored with every table this run writes."""
        return {
            "run_id": self.run_id,
            "as_of": self.as_of.isoformat(),
            "attempt": self.attempt,
        }

    def wrote(self, metadata: dict[str, Any]) -> bool:
        """Return whether a table with this metadata was committed by any attempt of this run."""
        return (metadata.get("run_id"), metadata.get("as_of")) == (
            self.run_id,
            self.as_of.isoformat(),
        )
