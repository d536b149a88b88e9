"""Table definition for model evaluation metrics on held-out data."""

from tillbook.sources.tables import TEXT, Table

QUALITY = Table(
    "quality",
    {
        "metric": TEXT,
        "model": "double",
        "baseline": "double",
        "held_out_rows": "bigint",
    },
    key=("metric",),
)
