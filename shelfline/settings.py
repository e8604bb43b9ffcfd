"""Deployment-specific names and business parameters."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

_MINIMUMS = {
    "row_tolerance_factor": 0,
    "min_row_tolerance": 0,
    "peer_groups": 1,
    "ids_per_block": 1,
    "max_batch_bytes": 1,
}


@dataclass(frozen=True)
class Settings:
    """Table locations and business rules for a deployment.

    Attributes:
        app_namespace: Namespace of the field app's raw tables; may include a catalog.
        recognition_namespace: Namespace of the recognition service's raw tables.
        raw_names: Fully qualified names of raw tables not at ``<namespace>.<standard name>``.
        target_namespace: Namespace for all output tables.
        target_location: Base path for output tables. Defaults to the namespace's location.
        table_format: Storage format of fully overwritten tables.
        hours_behind_utc: Fixed offset of local time; there is no daylight saving.
        agent_role: Role id that identifies a user as a field agent.
        row_tolerance_factor: Distance that separates two shelf rows, as a fraction of the photo's
            median bounding box height.
        min_row_tolerance: Lower bound on that distance, in bounding box units.
        one_clock: Report manual answers in local time, like automatic ones, instead of UTC.
        fold_accents: Ignore accents when matching equipment keywords in a question.
        cutoff: Boundary between historical and new data. Models train on data before it, and
            incremental jobs run their initial load as of this time.
        placeholder_images: File names that the app sends in place of a photo.
        peer_groups: Number of clusters of similar stores used for recommendations.
        ids_per_block: Number of consecutive ids per partition of an updatable table. About one
            day's worth of ids keeps each update within a few partitions.
        max_batch_bytes: Maximum input size per streaming micro-batch.
    """

    app_namespace: str = "raw_app"
    recognition_namespace: str = "raw_recognition"
    raw_names: Mapping[str, str] = field(default_factory=dict)
    target_namespace: str = "marts"
    target_location: str | None = None
    table_format: str = "parquet"

    hours_behind_utc: int = 6
    agent_role: int = 2
    row_tolerance_factor: float = 0.6
    min_row_tolerance: float = 10.0
    one_clock: bool = False
    fold_accents: bool = False
    cutoff: datetime = datetime(2025, 4, 1)
    placeholder_images: Sequence[str] = ("pendiente.jpg",)
    peer_groups: int = 24

    ids_per_block: int = 4096
    max_batch_bytes: int = 64 * 2**30

    def __post_init__(self) -> None:
        for name, minimum in _MINIMUMS.items():
            if getattr(self, name) < minimum:
                raise ValueError(
                    f"{name} must be at least {minimum}, not {getattr(self, name)}"
                )
        if not isinstance(self.cutoff, datetime) or self.cutoff.tzinfo:
            raise ValueError(
                f"cutoff must be a date and time without a zone, not {self.cutoff}"
            )
