"""Incremental job that updates orders and the supplier scorecard from change feed batches between exports."""

from pyspark.sql import DataFrame

from waybill.model.marketplace import StoredMarketplace
from waybill.plans.order_book import OrderBook
from waybill.plans.scorecard import StoredScorecard
from waybill.settings import DEFAULTS, Settings
from waybill.sources.warehouse import Warehouse


class IntradayPipeline:
    """Maintains an order ``book`` and a ``scorecard`` in the ``name`` directory under the warehouse root.

    Both are seeded from the silver tables on the first merge, then updated only from the change feed. To reseed from a
    newer export, use a new name.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = "intraday",
        settings: Settings = DEFAULTS,
    ) -> None:
        base_dir = warehouse.root / name
        self._warehouse = warehouse
        self.book = OrderBook(warehouse.spark, (base_dir / "orders").location)
        self.scorecard = StoredScorecard(
            warehouse.spark, (base_dir / "scorecard").location, settings
        )

    def merge(self, changes: DataFrame) -> None:
        """Merge a batch of raw changes and refresh the scorecard. Batches may overlap, repeat or arrive out of order."""
        marketplace = StoredMarketplace(self._warehouse)
        if self.book.last_batch() < 0:
            self.book.seed(marketplace.orders)
            self.scorecard.refresh(self.book, marketplace)
        self.book.merge(changes)
        self.scorecard.refresh(self.book, marketplace)
