"""Price periods that stay right while crawls stream in, late cards included.

The table below holds one price per name and capture time, in one folder per UTC day. A
micro-batch reads and rewrites only the days that its cards belong to, so a late card costs
one old day, not the whole history. Each stored price knows whether it differs from the one
before it on its day; periods are put together from those alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscan import schemas
from shelfscan.operators.crawl_runs import crawl_offers
from shelfscan.operators.ordering import last_known
from shelfscan.operators.pages import utc_day
from shelfscan.operators.price_history import price_periods
from shelfscan.settings import temporary_stages
from shelfscan.sinks.product_table import SnapshotTable


class DailyPrices(SnapshotTable):
    """Prices by day under ``root``; every write replaces the days that it holds."""

    schema = T.StructType([
        T.StructField("name", T.StringType()), T.StructField("captured_at", T.TimestampType()),
        T.StructField("capture_seq", T.LongType()), T.StructField("card_pos", T.IntegerType()),
        T.StructField("price_min", schemas.PRICE), T.StructField("price_max", schemas.PRICE),
        T.StructField("differs", T.BooleanType())])
    folders = ("day",)

    def _newest_days(self, before: int | None) -> dict[str, str]:
        """The folder of each day's newest committed write, of those numbered below ``before``."""
        newest = {}
        for number, _, path, committed in self._entries():
            if committed and (before is None or number < before):
                fs, folder = self._fs_path(path)
                days = [status.getPath().getName() for status in fs.listStatus(folder)]
                newest |= {day.removeprefix("day="): f"{path}/{day}" for day in days if day.startswith("day=")}
        return newest

    def read_days(self, days: list[str] | None = None, before: int | None = None) -> DataFrame:
        newest = self._newest_days(before)
        paths = [path for day, path in newest.items() if days is None or day in days]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self._empty()

    def merge(self, offers: DataFrame, number: int) -> None:
        """Add ``offers``, as write ``number``. Of equal names and times the first card counts.

        Repeating a committed write changes nothing.
        """
        keys, prices = ["name", "captured_at"], ["capture_seq", "card_pos", "price_min", "price_max"]
        touched = [str(row[0]) for row in offers.select(utc_day("captured_at")).distinct().collect()]  # calendar days
        rows = self.read_days(touched, before=number).select(*keys, *prices).union(offers.select(*keys, *prices))
        first = rows.groupBy(*keys).agg(F.min(F.struct(*prices)).alias("_first")).select(*keys, "_first.*")
        values = F.struct("price_min", "price_max")
        ordered = last_known(first.withColumn("day", utc_day("captured_at")), ["day", "name"], ["captured_at"], values, "_before")
        differs = F.col("_before").isNull() | (F.col("_before") != values)
        self._write(ordered.withColumn("differs", differs).hint("rebalance", "day"), "append", number)

    def periods(self) -> DataFrame:
        """name, valid_from, valid_to, price_min, price_max of all stored prices."""
        return price_periods(self.read_days().filter("differs").select("name", "captured_at", "price_min", "price_max"))


def keep_price_history(crawl_cards: DataFrame, categories: DataFrame, root: str, checkpoint: str,
                       available_now: bool = True) -> DailyPrices:
    """Merge the cards of a stream into the prices at ``root``, in any order of arrival.

    A stopped stream goes on from its checkpoint; a batch that had been written before the stop
    is recognised by its number.
    """
    table = DailyPrices(crawl_cards.sparkSession, root)

    def write(batch: DataFrame, batch_id: int) -> None:
        with temporary_stages(batch.sparkSession):
            table.merge(crawl_offers(batch, categories), batch_id + 1)

    writer = crawl_cards.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return table

