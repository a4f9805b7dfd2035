"""The weekly grid of call times. A slot is one time on one day; ``REP_SLOT_KEY`` identifies a slot for one rep."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from callplan.functions.dates import WEEKDAYS, weekday_name_from_number

REP_SLOT_KEY = ("rep", "slot_no")


@dataclass(frozen=True)
class SlotGrid:
    """Evenly spaced slots from ``first_minute`` to ``last_minute`` inclusive, on each day of the week.

    Slots are numbered day by day from Monday: ``slot_no = per_day * day + i``. The defaults are the
    standard working day, 08:00 to 19:23, with 200 slots.
    """

    first_minute: int = 480
    last_minute: int = 1163
    per_day: int = 200

    def __post_init__(self) -> None:
        if self.per_day < 1 or self.last_minute < self.first_minute:
            raise ValueError(f"{self} holds no slot")

    @property
    def size(self) -> int:
        return len(WEEKDAYS) * self.per_day

    @property
    def spacing(self) -> Fraction:
        """Minutes between consecutive slots."""
        return Fraction(self.last_minute - self.first_minute, max(self.per_day - 1, 1))

    def every_minute(self) -> "SlotGrid":
        """Return a grid for the same working day with one-minute slots."""
        return SlotGrid(
            self.first_minute,
            self.last_minute,
            self.last_minute - self.first_minute + 1,
        )

    def times(self) -> list[tuple[str, Fraction]]:
        """Return the weekday and exact minute of every slot, ordered by slot number."""
        minutes = [self.first_minute + self.spacing * i for i in range(self.per_day)]
        return [(weekday, minute) for weekday in WEEKDAYS for minute in minutes]

    def contains(self, slot_no: Column) -> Column:
        """Return whether ``slot_no`` is within the grid; false for null."""
        return slot_no.isNotNull() & slot_no.between(0, self.size - 1)

    def weekday_no(self, slot_no: Column) -> Column:
        return floor(slot_no / self.per_day).cast("int")

    def minute(self, slot_no: Column) -> Column:
        """Return the slot's minute of day, including the fractional part."""
        return (
            self.first_minute
            + slot_no % self.per_day * self.spacing.numerator / self.spacing.denominator
        )

    def all_slots(self) -> Column:
        return sequence(lit(0), lit(self.size - 1))

    def slots_between(self, weekday_no: Column, start: Column, end: Column) -> Column:
        """Return the weekday's slot numbers from minute ``start`` to minute ``end``, inclusive."""

        def slot_offset(minute: Column) -> Column:
            return try_divide(
                (minute - self.first_minute) * self.spacing.denominator,
                lit(self.spacing.numerator),
            )

        first = greatest(ceil(slot_offset(start)).cast("int"), lit(0))
        last = least(floor(slot_offset(end)).cast("int"), lit(self.per_day - 1))
        count = when(
            (start <= self.last_minute) & (end >= self.first_minute), last - first + 1
        ).otherwise(0)
        return F.slice(self.all_slots(), weekday_no * self.per_day + first + 1, count)

    def describe(self, df: DataFrame) -> DataFrame:
        """Add ``slot_weekday`` and ``slot_minute`` columns derived from ``slot_no``."""
        slot_no = col("slot_no")
        return df.withColumns(
            {
                "slot_weekday": weekday_name_from_number(self.weekday_no(slot_no)),
                "slot_minute": self.minute(slot_no),
            }
        )

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return one row per slot."""
        return self.describe(
            spark.range(self.size).select(col("id").cast("int").alias("slot_no"))
        )

    def expand(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per slot, without a join or a shuffle."""
        return df.withColumn("slot_no", explode(self.all_slots()))


DEFAULT_SLOT_GRID = SlotGrid()
