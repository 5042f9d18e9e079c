"""Analysis parameters (``Protocol``) and task sizing settings (``Limits``)."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Literal

from pyspark.sql import DataFrame

# The filter pads each end by reflecting this many values, so a series must be at least one value longer.
FILTER_PAD_LENGTH = 12
MIN_SERIES_LENGTH = FILTER_PAD_LENGTH + 1

# Variances below this are floating-point noise on a constant signal and are treated as zero.
ZERO_VARIANCE_THRESHOLD = 1e-12

SAMPLE_RATE_HZ = 10


@dataclass(frozen=True)
class Protocol:
    """Parameters of the symmetry analysis. Lengths are in samples; the defaults are the standard protocol.

    Attributes:
        head_rows: rows dropped at the start of a recording, while the phone is being handled.
        tail_values: values dropped at the end of each axis, for the same reason.
        min_length: minimum number of values required after trimming for an axis to produce a series.
        cutoffs: low-pass cutoff per axis, as a fraction of the Nyquist frequency.
        slice_size: values per slice, the window whose variance measures foot movement.
        coverage: ``tested`` compares the slices in about the first fifth of a walk, ``inner`` all but the last slice.
        pairing: ``ordinal`` matches the i-th left with the i-th right file, ``trial`` matches trial numbers.
        verdict_limits: p-value threshold that each axis must exceed for a walk to be classified as symmetric.
        finding_limits: p-value threshold that an axis must exceed to be reported as symmetric.
    """

    head_rows: int = 80
    tail_values: int = 80
    min_length: int = MIN_SERIES_LENGTH
    cutoffs: Mapping[str, float] = field(
        default_factory=lambda: {"X": 0.35, "Y": 0.7, "Z": 0.9}
    )
    slice_size: int = 20
    coverage: Literal["tested", "inner"] = "tested"
    pairing: Literal["ordinal", "trial"] = "ordinal"
    verdict_limits: Mapping[str, float] = field(
        default_factory=lambda: {"X": 0.05, "Y": 0.01, "Z": 0.0001}
    )
    finding_limits: Mapping[str, float] = field(
        default_factory=lambda: {"X": 0.05, "Y": 0.05, "Z": 0.0001}
    )

    def __post_init__(self) -> None:
        if self.head_rows < 0 or self.tail_values < 0:
            raise ValueError("trims cannot be negative")
        if self.min_length < 1:
            raise ValueError("a series needs at least one value")
        if self.slice_size < 2:
            raise ValueError("a slice needs at least two values to have a variance")
        if not all(0 < cutoff < 1 for cutoff in self.cutoffs.values()):
            raise ValueError("cutoffs must lie strictly between 0 and 1")
        if self.coverage not in ("tested", "inner"):
            raise ValueError(f"unknown coverage {self.coverage!r}")
        if self.pairing not in ("ordinal", "trial"):
            raise ValueError(f"unknown pairing {self.pairing!r}")

    @property
    def min_values(self) -> int:
        """Minimum number of valid values that an axis needs after the head trim."""
        return self.tail_values + self.min_length

    def untrimmed(self) -> "Protocol":
        """Return a copy of this protocol that keeps every valid value."""
        return replace(self, head_rows=0, tail_values=0, min_length=1)


STANDARD = Protocol()
UNTRIMMED = STANDARD.untrimmed()
WHOLE_WALK = Protocol(coverage="inner", pairing="trial")


@dataclass(frozen=True)
class Limit:
    """A Spark session setting that bounds the data per task. Limits affect query plans but never exact results."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the limit configured in the Spark session of ``df``, or the default if unset."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


class Limits:
    """All configurable limits in the library."""

    # Number of samples from one recording packed into a single array.
    CHUNK_SIZE = Limit("spark.evenstep.chunkSize", 16_384)
    # Maximum rows per key that a single task may sort; larger groups are split across tasks.
    GROUP_ROWS = Limit("spark.evenstep.maxGroupRows", 65_536)
    # Target average rows per task when hashing or sorting all rows; the task count scales with the row count.
    TASK_ROWS = Limit("spark.evenstep.rowsPerTask", 750_000)
    # Maximum estimated table size for sorting lines before packing; larger tables are packed in read order.
    SORTED_BYTES = Limit("spark.evenstep.maxSortedBytes", 16 << 20)
    # Maximum slice variances per segment that a single task may search for change points.
    SEGMENT_SLICES = Limit("spark.evenstep.maxSegmentSlices", 1_000_000)
    # Maximum measured size for broadcasting a lookup table.
    BROADCAST_BYTES = Limit("spark.evenstep.maxBroadcastBytes", 32 << 20)
    # Maximum bytes of a text file that a task reads as a single split.
    WHOLE_FILE_BYTES = Limit("spark.evenstep.maxWholeFileBytes", 4 << 20)
