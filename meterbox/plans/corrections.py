"""Trip files that are delivered again: replace what a file brought, month by month.

A trip's columns are minimums over all rows of the trip, so a file's rows can't be taken
out of the trip fact. Beside it, a table keeps the staged trips that each file brought.
A corrected file replaces its own trips there; the fact and the monthly revenue mart are
then built anew for the months that the file's old or new rows fall in. Trips collapse only
there, once for all files, since a minimum over files needs no minimums of each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbox.operators.monthly import MonthlyTable, months_in
from meterbox.plans.warehouse import collapse_trips, label_payments, monthly_zone_revenue, trip_fact, with_trip_id
from meterbox.schemas import CLEAN_COLUMNS, FACT_CONTRACT, struct_of

FILE = "source_file"


class TripTables:
    """The trip fact and revenue mart under ``root``, kept up to date file by file."""

    def __init__(self, spark: SparkSession, root: str, payments: DataFrame, zones: DataFrame):
        self.spark, self.root, self.payments, self.zones = spark, root, payments, zones
        types = dict(FACT_CONTRACT)
        self.by_file = MonthlyTable(spark, f"{root}/trips_by_file", struct_of(
            [(FILE, "string"), *((c, types[c]) for c in CLEAN_COLUMNS if c != "trip_id")]), "pickup_datetime")
        self.fact = MonthlyTable(spark, f"{root}/trip_fact", struct_of(FACT_CONTRACT), "pickup_datetime")
        empty = monthly_zone_revenue(spark.createDataFrame([], struct_of(FACT_CONTRACT)))
        self.mart = MonthlyTable(spark, f"{root}/monthly_zone_revenue", empty.schema, "revenue_month")

    def load_files(self, trips: DataFrame, replaced: list[str]) -> list[str]:
        """Load the staged trips of some files, each with its ``source_file``.

        All that the files named in ``replaced`` brought before is taken out first. Loading
        the same files twice, or in another order, ends in the same tables. Returns the
        months written.
        """
        added = label_payments(trips, self.payments).select(*self.by_file.schema.fieldNames())
        from_replaced = F.coalesce(F.col(FILE).isin(replaced), F.lit(False))
        touched = set(months_in(trips, "pickup_datetime"))
        if replaced:
            touched |= set(months_in(self.by_file.read().where(from_replaced), "pickup_datetime"))
        months = sorted(touched)
        kept = self.by_file.read(months).where(~from_replaced)
        self.by_file.replace(kept.unionByName(added), months)
        self.rebuild(months)
        return months

    def rebuild(self, months: list[str]) -> None:
        """Build some months of the fact and the mart from the trips of all files."""
        clean = with_trip_id(collapse_trips(self.by_file.read(months), self.payments))
        self.fact.replace(trip_fact(clean, self.zones), months)
        self.mart.replace(monthly_zone_revenue(self.fact.read(months)), months)
