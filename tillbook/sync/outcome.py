"""Result type for steps that modify the ledger."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tillbook.sources.ledger import Ledger


class Outcome(NamedTuple):
    """The ledger with a step's changes staged, and a DataFrame describing the actions taken."""

    ledger: Ledger
    rows: DataFrame

    def publish(self) -> "Outcome":
        """Publish the staged changes and return a copy of this outcome with the new ledger."""
        return self._replace(ledger=self.ledger.publish())
